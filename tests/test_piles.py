"""Hotspots of distinct overlapping shapes: results stay exact, and no step enumerates or materializes all pairs."""

from __future__ import annotations

import tracemalloc
from datetime import datetime, timedelta

import numpy as np
import pytest

from landsieve.config import TuningSetting
from landsieve.kernels import arrow, edges, regions
from landsieve.plans import quality
from tests import odd_tables
from tests.brute_force.regions import Region
from tests.odd_tables import CLASSES, LATER
from tests.runs import QueryRun
from tests.sketches import (
    box,
    rect_ring,
    ring,
    random_lattice_shape,
    shape_array,
    stored,
)

PAIRWISE_QUERIES = [
    "top_mask_features",
    "mask_omission",
    "degradation_then_clearing",
    "mask_contact_hops",
    "touching_pairs",
]


def random_hexagons(rng: np.random.Generator, centre: complex, n: int) -> list:
    """Generate `n` distinct hexagons near `centre`. Most, but not all, overlap."""
    corners = np.exp(1j * (np.arange(6) + rng.uniform(0, 1, (n, 1)))) * rng.uniform(
        0.6, 1, (n, 6)
    )
    points = (
        centre
        + rng.normal(0, 1.2, (n, 2)) @ [[1], [1j]]
        + corners * rng.uniform(1, 6, (n, 1))
    )
    return [
        [[ring(*((point.real, point.imag) for point in row))]]
        for row in points.tolist()
    ]


def outlines(shapes: list):
    return arrow.write_outlines(regions.from_shapes(shape_array(shapes)), len(shapes))


@pytest.fixture(scope="module")
def piled(spark, tmp_path_factory, pytestconfig):
    """Build two hotspots: one on the mask where four cells meet, and one linked to it only by a chain of alerts."""
    rng = np.random.default_rng(pytestconfig.getoption("--seed"))
    hollow_square = [[rect_ring(-14, -14, 14, 14), rect_ring(-12, -12, 12, 12)]]
    adjacent_boxes = [
        box(x, y, x + 3, y + 3) for x in range(-6, 6, 3) for y in range(-6, 6, 3)
    ]
    edge_cases = [
        None,
        [],
        hollow_square,
        odd_tables.COLLINEAR_SHAPE,
        odd_tables.BOW_TIE,
        *adjacent_boxes,
        *[box(-3, 0, 0, 3)] * 12,
    ]
    shapes = [
        *random_hexagons(rng, 0, 90),
        *random_hexagons(rng, 48 + 1j, 110),
        *edge_cases,
    ]
    dates = [
        LATER + timedelta(int(days)) for days in rng.integers(-40, 90, len(shapes)) * 7
    ]
    dates[:4], dates[-12:] = [
        None,
        None,
        datetime(1969, 12, 20),
        datetime(1969, 12, 30),
    ], [datetime(2023, 5, 1)] * 12
    chain = [(box(x, 0.5, x + 11, 1.5), LATER) for x in (2, 12, 22, 32, 52, 62)]
    alerts = [
        {
            "object_id": k - 5,
            "class_name": CLASSES[k % 2],
            "data_img": image_date,
            "ogr_geometry": stored(shape),
        }
        for k, (shape, image_date) in enumerate([*zip(shapes, dates), *chain])
    ]
    features = [
        {"gid": k, "geom": stored(shape)}
        for k, shape in enumerate([*random_hexagons(rng, 1j, 110), *edge_cases])
    ]
    folder = odd_tables.write(
        tmp_path_factory.mktemp("piled"), {"alerts": alerts, "mask_features": features}
    )
    session = spark.newSession()
    session.conf.set(TuningSetting.CELL_FRAGMENTS.key, 30)
    return QueryRun(session, folder, PAIRWISE_QUERIES)


@pytest.mark.parametrize("name", PAIRWISE_QUERIES)
def test_hotspot_results_are_exact(piled, name):
    assert len(piled[name]) > 50
    piled.check(name)


@pytest.mark.parametrize("step", [1, 1.37 * np.exp(0.61j)])
def test_probes_distinguish_overlapping_from_touching_shapes(spark, step):
    rng = np.random.default_rng(1)
    a, b = ([random_lattice_shape(rng, step) for _ in range(40)] for _ in range(2))
    pair_mask = rng.random((40, 40)) < 0.8
    actual = regions.overlap_matrix(
        outlines(a), outlines(b), np.arange(40), np.arange(40), pair_mask
    )
    b_regions = list(map(Region.of, b))
    assert (
        actual
        == pair_mask
        & [
            [region.overlaps(other) for other in b_regions]
            for region in map(Region.of, a)
        ]
    ).all()


def test_probes_skip_area_computation_for_most_hotspot_pairs(monkeypatch):
    shared_m2, pair_counts = regions.shared_m2, []
    monkeypatch.setattr(
        regions,
        "shared_m2",
        lambda a, b, n: pair_counts.append(n) or shared_m2(a, b, n),
    )
    hotspot = outlines(random_hexagons(np.random.default_rng(1), 0, 300))
    indices = np.arange(300)
    overlaps = regions.overlap_matrix(
        hotspot, hotspot, indices, indices, np.ones((300, 300), bool)
    )
    assert sum(pair_counts) < overlaps.sum() / 5


def test_distinct_shapes_with_same_bbox_are_not_compared_as_duplicates(
    spark, monkeypatch
):
    monkeypatch.delattr(quality.regions, "same_region")
    concave_shapes = [
        [[ring((0, 0), (9, 0), (9, 9), (4, 1 + k / 100), (0, 9))]]
        for k in [0, *range(500)]
    ]
    rows = [
        {"object_id": k, "ogr_geometry": stored(shape)}
        for k, shape in enumerate(concave_shapes)
    ]
    actual = quality.find_duplicates(
        spark.createDataFrame(odd_tables.to_arrow_table("alerts", rows))
    )
    assert sorted(actual.collect()) == [(0, 0, 2), (1, 0, 2)]


def test_sweep_over_collinear_edges_uses_bounded_memory():
    min_y = np.arange(40_000.0)
    tracemalloc.start()
    i, j = edges.find_intersecting_boxes(
        np.zeros(len(min_y), int),
        np.array([0 * min_y, min_y, 0 * min_y, min_y + 1]),
        0.0,
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(i) == len(min_y) - 1 and (np.abs(i - j) == 1).all()
    assert peak < 100 * 2**20
