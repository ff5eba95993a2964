"""Graph algorithms implemented as iterative joins and aggregations.

Adjacency lists are never collected: aggregations combine map-side, and adaptive query execution
splits skewed joins on high-degree nodes. Lineage is truncated by writing to shared scratch space.
"""
