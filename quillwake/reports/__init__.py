"""Read-only audits and reports. Each takes DataFrames and returns a single DataFrame."""
