"""Exact and approximate cosine similarity joins between tables of vectors.

Modules, from highest to lowest level:

- ``leaders``, ``neighbors`` and ``index`` are the job-facing APIs: cache misses, nearest neighbors, indexed search.
- ``joins`` finds each probe's top-k targets, either by brute force or within its nearest cells.
- ``cells`` partitions vectors with k-means, and ``tiles`` co-locates them in tasks by broadcasting or tiling.
- ``scoring`` computes the similarities between two blocks of vectors.
"""
