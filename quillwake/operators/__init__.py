"""DataFrame transformations: job steps and the skew-resistant operators they use."""
