"""Compare rows ignoring order. Expected values may be exact values, approximate floats, regions or ranges."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from tests.brute_force.regions import Region

# A hundredth of a square metre.
TOLERANCE_HA = 1e-6


class Between(NamedTuple):
    low: object
    high: object


ANY_TEXT = Between(" ", "~")


def approx(value: float, tolerance: float) -> Between:
    return Between(value - tolerance, value + tolerance)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    expected = list(expected)
    approx_indices = {
        i
        for row in expected
        for i, value in enumerate(row)
        if isinstance(value, (float, Region, Between))
    }

    def get_exact_key(row: tuple) -> tuple:
        return tuple(value for i, value in enumerate(row) if i not in approx_indices)

    unmatched_by_key = defaultdict(list)
    unexpected = []
    for row in expected:
        unmatched_by_key[get_exact_key(row)].append(row)
    for row in actual:
        candidates = unmatched_by_key[get_exact_key(row)]
        match_index = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if all(map(_matches, row, candidate))
            ),
            None,
        )
        if match_index is None:
            unexpected.append(tuple(row))
        else:
            candidates.pop(match_index)
    missing = [row for rows in unmatched_by_key.values() for row in rows]
    assert (
        not missing and not unexpected
    ), f"{_format_row_sample(missing)} missing, {_format_row_sample(unexpected)} unexpected"


def _matches(actual: object, expected: object) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, Between):
        return expected.low <= actual <= expected.high
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=TOLERANCE_HA)
    if isinstance(expected, Region):
        actual_region = Region.from_wkt(actual)
        if actual_region.polygons == expected.polygons:
            return True
        same_count = len(actual_region.polygons) == len(expected.polygons)
        return (
            actual_region.is_valid
            and same_count
            and (actual_region - expected).ha + (expected - actual_region).ha
            < 10 * TOLERANCE_HA
        )
    return actual == expected


def _format_row_sample(rows: list[tuple]) -> str:
    return f"{len(rows)} rows {[text[:200] for text in sorted(map(str, rows))[:3]]}"
