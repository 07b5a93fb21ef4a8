"""Tests that compare the geometry kernels with JTS on random shapes with many edge cases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from landsieve.functions import regions
from landsieve.kernels import areas, arrow, overlay
from landsieve.kernels.regions import from_shapes
from tests.brute_force.regions import Region, union
from tests.brute_force.tables import as_polygons, connected_components
from tests.sketches import box, rect_ring, ring, random_lattice_shape, shape_array

pytestmark = pytest.mark.usefixtures("spark")

# Transforms from points on a small lattice to coordinates, either exact or with floating-point rounding error.
TRANSFORMS = {"exact": 1, "turned": 1.37 * np.exp(0.61j)}


def kernel(func, *columns, **options) -> list:
    """Run a column function's kernel on a batch and spot-check that each row's result is independent of other rows."""
    results = func.kernel(*columns, **options).to_pylist()
    for k in range(0, len(results), 3):
        (row_result,) = func.kernel(
            *(column[k : k + 1] for column in columns), **options
        ).to_pylist()
        assert flatten_numbers(row_result) == pytest.approx(
            flatten_numbers(results[k]), rel=1e-12, abs=1e-6
        )
    return results


def flatten_numbers(value) -> list:
    if isinstance(value, dict):
        return flatten_numbers(list(value.values()))
    if isinstance(value, list):
        return sorted(number for item in value for number in flatten_numbers(item))
    return [value] if isinstance(value, (int, float)) else []


def outlines(shapes: list) -> pa.Array:
    return arrow.write_outlines(from_shapes(shape_array(shapes)), len(shapes))


def make_outline_groups(groups: list[list]) -> pa.Array:
    return pa.array(
        [outlines(group).to_pylist() for group in groups], pa.list_(pa.binary())
    )


def assert_same_region(shape: list, expected: Region) -> None:
    actual = Region(as_polygons(shape))
    assert actual.is_valid
    actual_ha, expected_ha = (
        sorted(polygon.ha for polygon in region.pieces())
        for region in (actual, expected)
    )
    assert actual_ha == pytest.approx(expected_ha, abs=1e-6)
    assert not actual - expected


@pytest.fixture(params=TRANSFORMS)
def draw(request):
    rng = np.random.default_rng(request.config.getoption("--seed"))
    return lambda count: [
        random_lattice_shape(rng, TRANSFORMS[request.param]) for _ in range(count)
    ]


def test_repair_returns_valid_geometry_using_even_odd_rule(draw):
    shapes = draw(150)
    for shape, repaired in zip(shapes, kernel(regions.repair, shape_array(shapes))):
        assert (repaired is None) == Region(shape).is_valid
        if repaired is not None:
            assert_same_region(repaired, Region.of(shape))
            assert kernel(regions.repair, shape_array([as_polygons(repaired)])) == [
                None
            ]


def test_split_area_is_exactly_zero_for_empty_intersection_or_difference(draw):
    shapes, masks = draw(150), draw(150)
    for shape, mask, split in zip(
        shapes, masks, kernel(regions.split_area, outlines(shapes), outlines(masks))
    ):
        a, b = Region.of(shape), Region.of(mask)
        for actual, expected in (
            (split["inside_m2"], a & b),
            (split["outside_m2"], a - b),
        ):
            assert actual == (
                pytest.approx(expected.ha * 1e4, abs=1e-3) if expected else 0
            )


@pytest.mark.parametrize("outside", [False, True])
def test_clipped_outlines_convert_to_valid_polygons(draw, outside):
    shapes, masks = draw(80), draw(80)
    clipped = kernel(regions.clip, outlines(shapes), outlines(masks), outside=outside)
    rebuilt = kernel(regions.to_shape, pa.array([[row["clipped"]] for row in clipped]))
    for shape, mask, row in zip(shapes, masks, rebuilt):
        a, b = Region.of(shape), Region.of(mask)
        assert_same_region(row["shape"], a - b if outside else a & b)


@pytest.mark.parametrize("size", [2, 4, 20])
def test_union_of_small_and_large_groups(draw, size):
    groups = [draw(size) for _ in range(100 // size)]
    for group, row in zip(
        groups, kernel(regions.to_shape, make_outline_groups(groups))
    ):
        assert_same_region(row["shape"], union(list(map(Region.of, group))))


@pytest.mark.parametrize("level", [8, 10])
def test_fragments_fit_grid_cells_and_union_to_original_shape(draw, level):
    shapes = draw(60)
    fragments_by_shape = kernel(regions.cut_shape, shape_array(shapes), level=level)
    rebuilt = kernel(
        regions.to_shape,
        pa.array(
            [
                [fragment["outline"] for fragment in fragments]
                for fragments in fragments_by_shape
            ]
        ),
    )
    for shape, fragments, row in zip(shapes, fragments_by_shape, rebuilt):
        assert_same_region(row["shape"], Region.of(shape))
        assert sum(fragment["area_m2"] for fragment in fragments) == pytest.approx(
            row["area_m2"], abs=1e-3
        )
        for fragment in fragments:
            xmin, ymin, xmax, ymax = np.array(list(fragment["box"].values())) * 2**level
            assert xmax <= np.floor(xmin) + 1 and ymax <= np.floor(ymin) + 1


@pytest.mark.parametrize("degrees", [1e-13, 5e-10, 2e-9])
def test_vertex_noise_preserves_area_and_validity(draw, degrees):
    shapes, rng = draw(90), np.random.default_rng(0)

    def jitter_ring(points: list) -> list:
        jittered = (
            np.array(points[:-1]) + rng.normal(0, degrees, (len(points) - 1, 2))
        ).tolist()
        return [*jittered, jittered[0]]

    def tile_and_union(shapes: list) -> list:
        tiled = regions.cut_shape.kernel(shape_array(shapes), level=9).to_pylist()
        groups = [
            [
                fragment["outline"]
                for fragments in tiled[k : k + 3]
                for fragment in fragments
            ]
            for k in range(0, len(tiled), 3)
        ]
        return regions.to_shape.kernel(pa.array(groups)).to_pylist()

    noisy_shapes = [
        [list(map(jitter_ring, polygon)) for polygon in shape] for shape in shapes
    ]
    for expected, actual in zip(tile_and_union(shapes), tile_and_union(noisy_shapes)):
        assert Region(as_polygons(actual["shape"])).is_valid
        assert actual["area_m2"] == pytest.approx(
            expected["area_m2"], abs=1e-3 + degrees * 2e9
        )


def test_simplification_preserves_corner_with_two_close_vertices():
    shape = [
        [ring((0, 0), (8, 0), (8, 1), (4 + 3e-6, 1 + 4e-5), (4, 1 + 4e-5), (0, 1))]
    ]
    (row,) = kernel(regions.to_shape, make_outline_groups([[shape]]))
    assert as_polygons(row["shape"]) == shape


def test_contact_distinguishes_overlap_edge_and_point(draw):
    shapes, others = ([[shape[0][:1]] for shape in draw(300)] for _ in range(2))
    for shape, other, row in zip(
        shapes, others, kernel(regions.contact, outlines(shapes), outlines(others))
    ):
        a, b = Region.of(shape), Region.of(other)
        assert regions.ContactType(row["contact"]).name.lower() == (
            a and b and a.contact(b) or "none"
        )


def test_connected_components_link_overlapping_but_not_touching_shapes(draw):
    groups = [
        [[shape[0][:1]] for shape in draw(5) if Region.of([shape[0][:1]])]
        for _ in range(40)
    ]
    ids = pa.array([list(range(len(group))) for group in groups])
    for group, component_ids in zip(
        groups, kernel(regions.leaders, ids, make_outline_groups(groups))
    ):
        members = list(enumerate(map(Region.of, group)))
        edges = [(i, j) for i, a in members for j, b in members[:i] if a.overlaps(b)]
        assert dict(enumerate(component_ids)) == connected_components(
            range(len(group)), edges
        )


def test_penetration_depth_is_bounded_by_two_buffers(draw):
    shapes = draw(40)
    masks = draw(40)
    depths = (1e-4, 3e-4, 7e-4)
    intersections = pa.array(
        [
            row["clipped"]
            for row in kernel(regions.clip, outlines(shapes), outlines(masks))
        ]
    )
    max_depths = kernel(
        regions.depth_reached, intersections, outlines(shapes), depths=depths
    )
    for shape, mask, max_depth in zip(shapes, masks, max_depths):
        a, b = Region.of(shape), Region.of(mask)
        for depth in depths:
            assert (
                a.is_entered(b, 1.02 * depth)
                <= (max_depth >= depth)
                <= a.is_entered(b, 0.98 * depth)
            )


def make_horizontal_strips(
    pitch: float, xmin: float = 0, coverage: float = 0.8
) -> list:
    """Build horizontal strips covering a fraction of a square's height, simulating rows of land parcels."""
    return [
        [rect_ring(xmin, y, xmin + 24, y + coverage * pitch)]
        for y in np.arange(0, 24, pitch)
    ]


@pytest.mark.parametrize("n_strips", [1, 5, 6, 14, 15, 48])
def test_estimates_are_within_error_bound_for_horizontal_strips(n_strips):
    strip_patterns = [
        make_horizontal_strips(24 / n_strips),
        make_horizontal_strips(24 / n_strips, 1, 0.45),
        make_horizontal_strips(24 / 7, 2, 0.3),
    ]
    assert_estimates_within(
        0.015,
        [box(0, 0, 24, 24)] * 3,
        [strip_patterns[:1], strip_patterns[:2], strip_patterns],
    )


def test_estimates_are_within_error_bound_for_random_shapes(draw):
    assert_estimates_within(0.05, draw(40), [draw(k % 5 * k % 23) for k in range(40)])


def assert_estimates_within(tolerance: float, shapes: list, groups: list[list]) -> None:
    coverages = kernel(
        regions.estimate_inside,
        outlines(shapes),
        make_outline_groups(groups),
        error=tolerance,
    )
    union_areas = kernel(
        regions.estimate_union_m2, make_outline_groups(groups), error=tolerance
    )
    for shape, group, coverage, union_m2 in zip(
        map(Region.of, shapes), groups, coverages, union_areas
    ):
        mask = union(list(map(Region.of, group)))
        assert union_m2 / 1e4 == pytest.approx(mask.ha, rel=tolerance, abs=1e-6)
        assert coverage["inside_share"] * shape.ha == pytest.approx(
            (shape & mask).ha, abs=tolerance * shape.ha + 1e-6
        )


def test_tiles_contain_only_nearby_boundary_segments():
    circle = 600 * np.exp(2j * np.pi * np.arange(20_000) / 20_000)
    shapes = shape_array(
        [
            [[ring(*zip(circle.real, circle.imag))]],
            [[ring((0, 0), (3200, 0), (3200, 3200))]],
        ]
    )
    circle_tiles, triangle_tiles = kernel(
        regions.borders_by_tile, shapes, level=5, margin=1e-3
    )
    assert (
        sum(len(tile["border"]) for tile in circle_tiles)
        < 1.3 * 20_000 * arrow.POINT.itemsize
    )
    assert 300 < len(triangle_tiles) < 800


def test_noding_raises_instead_of_exceeding_tolerance(monkeypatch):
    monkeypatch.setattr(overlay, "NODING_PASSES", 1)
    with pytest.raises(ArithmeticError, match="come to rest"):
        outlines([[[ring((0, 0), (2, 2), (2, 0), (0, 2))]]])


def test_signature_is_independent_of_geometry_representation():
    equivalent = [
        [[rect_ring(0, 0, 4, 2)], [rect_ring(6, 0, 7, 1)]],
        [
            [rect_ring(6, 0, 7, 1)[::-1]],
            [ring((4, 2), (0, 2), (0, 2), (0, 0), (1, 0), (4, 0))],
        ],
        [[rect_ring(0, 0, 3, 2)], [rect_ring(3, 0, 4, 2)], [rect_ring(6, 0, 7, 1)]],
    ]
    different = [
        box(0, 0, 4, 2),
        [[rect_ring(0, 0, 4, 2), rect_ring(1, 0.5, 2, 1)], [rect_ring(6, 0, 7, 1)]],
    ]
    signatures = [
        tuple(row["signature"].values())
        for row in kernel(regions.describe, shape_array(equivalent + different))
    ]
    assert len(set(signatures[:3])) == 1 and len(set(signatures)) == 3


@pytest.mark.parametrize(("degrees", "counts"), [(3e-10, False), (3e-9, True)])
def test_only_slivers_wider_than_noise_tolerance_have_area(degrees, counts):
    sliver_width = degrees * 2**10
    barely_overlapping, nearly_covered = kernel(
        regions.split_area,
        outlines([box(0, 0, 2 + sliver_width, 2)] * 2),
        outlines([box(2, 0, 4, 2), box(0, 0, 2, 2)]),
    )
    assert (
        (barely_overlapping["inside_m2"] > 0)
        == (nearly_covered["outside_m2"] > 0)
        == counts
    )


def test_split_area_handles_many_parallel_edges():
    strips = [[rect_ring(2 * k, 0, 2 * k + 1, 4)] for k in range(60)]
    shifted = [[rect_ring(2 * k + 0.5, 0, 2 * k + 1.5, 4)] for k in range(60)]
    (split,) = kernel(regions.split_area, outlines([strips]), outlines([shifted]))
    assert [split["inside_m2"], split["outside_m2"]] == pytest.approx(
        [Region(strips).ha * 1e4 / 2] * 2
    )


def test_ellipsoid_area_matches_published_value():
    world = [[[(-180, -90), (180, -90), (180, 90), (-180, 90), (-180, -90)]]]
    assert areas.area_m2(from_shapes(shape_array([world])), 1)[
        0
    ] / 1e6 == pytest.approx(510_065_621.7, abs=0.1)


def test_wkt_preserves_full_precision(draw):
    shapes = [*draw(20), box(0, 0, 1, 1), [], None]
    *wkt_strings, polygon_wkt, empty_wkt, null_wkt = kernel(
        regions.wkt, shape_array(shapes), single_as_polygon=True
    )
    assert [Region.from_wkt(wkt).polygons for wkt in wkt_strings] == shapes[:20]
    assert (
        polygon_wkt.startswith("POLYGON ((-60 -10, ")
        and empty_wkt == "MULTIPOLYGON EMPTY"
        and null_wkt is None
    )


@pytest.mark.parametrize(
    "shapes", [[], [None], [[]], [[[ring((0, 0), (1, 1), (2, 2))]]], [box(1, 1, 1, 1)]]
)
def test_kernels_handle_empty_null_and_zero_area_input(shapes):
    n = len(shapes)
    column = shape_array(shapes)
    empty_outlines = outlines(shapes)
    assert kernel(regions.cut_shape, column, level=5, sliver_m2=1.0) == [[]] * n
    assert kernel(regions.measure, column) == [{"area_m2": 0, "planar_deg2": 0}] * n
    assert kernel(regions.repair, column) == [[] if shape else None for shape in shapes]
    assert (
        kernel(regions.contact, empty_outlines, empty_outlines) == [{"contact": 0}] * n
    )
    singleton_groups = make_outline_groups([[shape] for shape in shapes])
    levels = pa.array([5] * n, pa.int32())
    assert kernel(regions.patches, singleton_groups, levels) == [[]] * n
    assert (
        kernel(regions.open_seams, outlines(shapes), levels)
        == [{"rim": b"", "seams": []}] * n
    )
    assert (
        kernel(regions.borders_by_tile, shape_array(shapes), level=5, margin=1e-3)
        == [[]] * n
    )
    assert kernel(regions.estimate_union_m2, singleton_groups, error=0.01) == [0] * n
    assert (
        kernel(regions.estimate_inside, outlines(shapes), singleton_groups, error=0.01)
        == [{"inside_share": 0}] * n
    )


@pytest.mark.parametrize(
    "points", [rect_ring(0, 0, 1, 1)[:-1], ring((0, 0), (1, 0), (float("nan"), 1))]
)
def test_malformed_rings_raise_value_error(points):
    with pytest.raises(ValueError, match="a shape has"):
        kernel(regions.measure, shape_array([[[points]]]))
