"""Predefined queries that run the jobs on a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame, using the default rules and the 2023
mask. Queries that write tables create a new warehouse in the shared folder and never modify their
inputs. Where a query can be expressed in plain SQL, a DuckDB reference query is defined alongside
it, and the tests compare the two results.
"""

from landsieve.config import Columns, Rules, Tables

RULES = Rules()
TABLES = Tables().of(RULES.year)
SAVANNA_COLUMNS = Columns(date="view_date", shape="geom")
