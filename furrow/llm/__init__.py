"""Operators that prepare text, conversations and embeddings for training language models.

The rest of the library does not depend on this package.

Counts are materialized before being joined back to their source rows. Adaptive query execution (AQE) can split
a skewed join key across tasks only if neither side of the join comes directly from an aggregation.
"""
