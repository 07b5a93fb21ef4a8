"""Run built-in queries and compare their results with the brute-force reference implementation."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from landsieve.cli import get_builtin_queries
from tests.brute_force import expected
from tests.brute_force.compare import assert_same_rows
from tests.brute_force.tables import Tables

QUERIES = get_builtin_queries()


class QueryRun:
    """Collected query results for an input folder. Queries run concurrently because none saturates the cores alone."""

    def __init__(self, spark, folder: str, query_names) -> None:
        self.folder, self.tables = folder, Tables(folder)
        self.columns: dict[str, str] = {}

        def run_query(name: str) -> list:
            df = QUERIES[name](spark, folder)
            self.columns[name] = ", ".join(map(" ".join, df.dtypes))
            return df.collect()

        with ThreadPoolExecutor(6) as pool:
            self._results: dict[str, Future] = {
                name: pool.submit(run_query, name) for name in query_names
            }

    def __getitem__(self, name: str) -> list:
        return self._results[name].result()

    def check(self, name: str) -> None:
        assert_same_rows(self[name], getattr(expected, name)(self.tables))
