"""Brute-force reference implementations of every job, sharing no code with the library.

They hold entire tables in memory, use no grid index, and run geometry operations with the JTS jar
that ships with Spark.
"""
