"""Vectorized array kernels that run inside Spark tasks.

Spark finds candidate shape pairs by splitting shapes into grid cells and joining or grouping by cell.
Each task then runs planar geometry on small groups of neighbours, which Spark has no built-in
functions for. These modules process a whole Arrow batch at once, without looping over rows.
"""
