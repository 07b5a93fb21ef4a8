"""Distributed operators: grid partitioning, spatial joins, dissolve, graph algorithms and keyed merges."""
