"""Small input tables, up to a few dozen rows each, that cover the edge cases of every rule.

All data is synthetic, including the corrupt archives and malformed geometries.
"""

from __future__ import annotations

import math
import struct
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landsieve.sources.inputs import SCHEMAS
from tests.brute_force.formats import to_wkb
from tests.sketches import (
    box,
    dbf,
    rect_ring,
    make_mask_archive,
    ring,
    random_lattice_shape,
    shp,
    stored,
    make_zip,
)

CLEARING, DEGRADATION = CLASSES = "DESMATAMENTO_CR", "DEGRADACAO"
LATER = datetime(2023, 9, 1, 12)
LAST_MOMENT = datetime(2023, 7, 31, 23, 59, 59, 999999)
ENTERED_AT = datetime(2024, 11, 1)

COLLINEAR_SHAPE = [[ring((1, 1), (3, 3), (5, 5))]]
BOW_TIE = [[ring((6, 2), (14, 7), (14, 2), (6, 7))]]
CIRCLE = [
    [ring(*((9 + 5 * math.cos(k / 8), 9 + 5 * math.sin(k / 8)) for k in range(50)))]
]

FEATURES = [
    ("d2023", [[rect_ring(0, 0, 10, 10), rect_ring(2, 6, 5, 9)]]),
    ("d2023", box(-10, 0, 0, 10)),
    ("D2023", box(-20, 0, -10, 10)),
    ("d2023", box(10, 10, 14, 14)),
    (None, box(0, -6, 6, 1)),
    (
        "r2023",
        [
            [
                rect_ring(100, 100, 200, 190),
                *(rect_ring(x, 150, x + 3, 170) for x in range(110, 190, 10)),
            ]
        ],
    ),
    ("r2023", box(110, 150, 113, 170)),
    *(("d2023", box(x, 40, x + 12, 44)) for x in range(-24, 72, 12)),
    *(("d2023", box(40, 2, 48, 8)) for _ in range(7)),
    *(
        ("d2023", [[ring((60 + k / 3, 2), (68, 3 + k / 5), (62, 9 + k / 7))]])
        for k in range(5)
    ),
    (
        "d2023",
        [
            [rect_ring(20, 0, 24, 4)],
            [rect_ring(22, 2, 26, 6)],
            [rect_ring(28, 0, 28.005, 0.005)],
            [rect_ring(20, 38, 22, 40)],
        ],
    ),
    ("d2023", [[ring((20, 20), (26, 24), (26, 20), (20, 24))]]),
    ("d2023", box(30, 20, 30.005, 20.005)),
    ("d2022", box(5, 0, 18, 4)),
    ("d2024", box(-40, -40, -30, -30)),
    ("d2023 ", box(-40, 20, -30, 30)),
    ("d2023\n", box(-40, 20, -30, 30)),
    ("d２０２３", box(-35, 25, -25, 35)),
    ("", box(-60, 0, -55, 5)),
    ("d2023", None),
    ("d2023", []),
    ("d2023", COLLINEAR_SHAPE),
]

ALERTS = [
    *(
        (CLEARING, LATER, shape)
        for shape in (None, [], COLLINEAR_SHAPE, BOW_TIE, CIRCLE, 2 * box(1, 1, 3, 3))
    ),
    *(
        (name, LATER, box(8, 1, 12, 3))
        for name in (CLEARING, "MINERACAO", "mineracao", "MINERACAO ", "", None)
    ),
    *(
        (CLEARING, image_ts, box(8, 4, 12, 5))
        for image_ts in (None, LAST_MOMENT, datetime(2023, 8, 1), datetime(2022, 7, 31))
    ),
    (
        CLEARING,
        LATER + timedelta(hours=3),
        [[ring((12, 3), (12, 1), (9, 1), (9, 1), (8, 1), (8, 3))]],
    ),
    (None, None, box(-50, -50, -48, -48)),
    (None, None, [[rect_ring(-50, -50, -48, -48)[::-1]]]),
    (DEGRADATION, LATER, box(0, 2, 3, 4)),
    (DEGRADATION, LATER, box(-3, 2, 3, 4)),
    (DEGRADATION, LATER, box(-13, 2, -7, 4)),
    (DEGRADATION, LATER, box(2, 6, 5, 9)),
    (DEGRADATION, LATER, box(1, 5, 3, 7)),
    (DEGRADATION, LATER, box(-8, -3, -2, 0)),
    (DEGRADATION, LATER, box(-23, -3, -20, 0)),
    (
        DEGRADATION,
        LATER,
        [[ring((-15, 12), (-12, 12), (-12, 5), (-12, 15), (-15, 15))]],
    ),
    (DEGRADATION, LATER, box(9.9, 6, 18, 9)),
    (DEGRADATION, LATER, box(29, 19, 31, 21)),
    (DEGRADATION, LATER, box(-38, 22, -33, 28)),
    (CLEARING, LATER, box(30, 36, 35, 49)),
    (CLEARING, LATER, [[rect_ring(95, 140, 135, 160)], [rect_ring(60, 140, 90, 160)]]),
    (CLEARING, LATER, box(128, 110, 160, 128)),
    (CLEARING, datetime(2024, 2, 1), box(-38, -38, -33, -33)),
    (DEGRADATION, datetime(2024, 9, 1), box(-33, -38, -27, -33)),
    (CLEARING, datetime(2024, 9, 1), box(-33, -33, -27, -31)),
    (CLEARING, datetime(2023, 3, 1), box(41, 3, 44, 6)),
    (DEGRADATION, datetime(2022, 8, 1), box(43, 3, 52, 6)),
    (DEGRADATION, datetime(2021, 5, 1), box(43, 3, 52, 6)),
    *((DEGRADATION, LATER, box(70, y, 73, y + 6)) for y in range(42, 92, 5)),
    *(
        (CLASSES[k % 2], LATER + timedelta(days=k % 5), box(45, 4, 51, 7))
        for k in range(30)
    ),
    *(
        (
            CLASSES[k % 2],
            LATER - timedelta(days=9 * k),
            box(62 + k / 4, 3, 69, 6 + k / 3),
        )
        for k in range(8)
    ),
]

EXPORTED_WKB = [
    to_wkb(box(8, 1, 12, 3)),
    to_wkb(BOW_TIE, ">"),
    struct.pack("<BII", 1, 0x20000006, 4674) + to_wkb(box(1, 1, 2, 2))[5:],
    struct.pack("<BII BIdd BII", 1, 7, 2, 1, 1, 0, 0, 1, 7, 1)
    + to_wkb(box(50, 50, 52, 52)),
    struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1),
    to_wkb([]),
    None,
    b"",
    b"junk",
    to_wkb(box(1, 1, 2, 2))[:-3],
    to_wkb(box(1, 1, 2, 2)) + b"\0",
    to_wkb([[rect_ring(1, 1, 2, 2)[:-1]]]),
    to_wkb([[[(0, 0), (200, 0), (0, 1), (0, 0)]]]),
]

# A hole listed before its two enclosing shells, and an orphan hole outside any shell.
RINGS = [
    rect_ring(2, 2, 4, 4),
    rect_ring(0, 0, 9, 9)[::-1],
    rect_ring(1, 1, 5, 5)[::-1],
    rect_ring(20, 0, 22, 2),
]
NESTED_ARCHIVE_MEMBERS = {
    "IN/A.SHP": shp([RINGS, None, None]),
    "IN/A.DBF": dbf(
        {"COUNTY": ["São João", "", ""], "Class_Name": ["d2023", "d2023", ""]},
        [2],
        "latin-1",
    ),
    "IN/A.CPG": b"ISO-8859-1",
}
# (file name, delivery day offset, zip bytes)
DELIVERIES = [
    (
        "a.zip",
        5,
        make_mask_archive(
            ("d2023", rect_ring(8, 0, 16, 12)), ("x2023", rect_ring(30, 36, 33, 50))
        ),
    ),
    ("old.zip", 5, make_mask_archive(("d2022", rect_ring(0, 0, 1, 1)))),
    (
        "a.zip",
        2,
        make_mask_archive(
            ("d2023", rect_ring(2, 6, 5, 9)), ("d2023", rect_ring(0, 10, 1, 40))
        ),
    ),
    ("a.zip", 9, make_zip(NESTED_ARCHIVE_MEMBERS)[:-30]),
    ("b/ü: 100%+.zip", 3, make_mask_archive(("d2023", rect_ring(-90, 0, -80, 5)))),
    ("b/ü: 100%+.zip", 3, make_zip(NESTED_ARCHIVE_MEMBERS)),
    ("empty.zip", 1, make_mask_archive()),
    ("c.zip", 1, None),
    ("c.zip", 2, make_zip({"c.shp": shp([None])})),
    (
        "c.zip",
        3,
        make_zip(
            {"c.shp": shp([None]), "c.dbf": dbf({"class_name": ["d2023", "d2023"]})}
        ),
    ),
    (
        "c.zip",
        4,
        make_zip(
            {
                "c.shp": shp([[rect_ring(0, 0, 1, 1)]])[:-8],
                "c.dbf": dbf({"class_name": ["d2023"]}),
            }
        ),
    ),
    ("c.zip", 5, make_zip({"c.shp": shp([None]), "c.dbf": dbf({"klass": ["d2023"]})})),
]

# (alert ID, change kind, event time offset in hours, arrival delay in hours, geometry)
CHANGES = [
    (7, "update", 5, 0, box(1, 1, 2, 2)),
    (7, "update", 2, 400, box(-50, 0, -45, 3)),
    (8, "delete", 3, 0, None),
    (8, "update", 1, 30, box(8, 1, 12, 3)),
    (9, "delete", 3, 0, None),
    (9, "insert", 3, 24, BOW_TIE),
    (10, "update", 3, 0, None),
    (901, "delete", 3, 0, None),
    (902, "update", 3, 0, box(8, 1, 12, 3)),
    (903, "insert", 723, 25, box(8, 1, 12, 5)),
    (904, "insert", 724, 0, box(8, 1, 12, 5)),
    (904, "insert", 725, 0, box(8, 1, 13, 5)),
    (905, "insert", 724, 0, box(13, 1, 15, 5)),
    (906, "insert", 10, 0, None),
    *((910 + k, "insert", 200 * k, 0, box(45, 4, 51, 7)) for k in range(6)),
    *((11, "update", k % 3, 0, box(8, 1, 11 + k, 3)) for k in range(8)),
]


def rows() -> dict[str, list[dict]]:
    county_area_pairs = zip(
        cycle([1, 1, 2, None, 1, 77, 3]), cycle([0.093, None, 0.0, 9.3, -1.0])
    )
    alerts = [
        {
            "object_id": k,
            "uuid": None if image_ts == LAST_MOMENT else f"u{k % 70}",
            "class_name": name,
            "data_img": image_ts,
            "satellite": f"S{k % 2}",
            "county_id": county_id,
            "area": area,
            "ogr_geometry": stored(shape),
            "date_audit": date(2024, 1, k % 3) if k % 3 else None,
        }
        for k, ((name, image_ts, shape), (county_id, area)) in enumerate(
            zip(ALERTS, county_area_pairs), 1
        )
    ]
    unmatched_rows = [
        {"object_id": 500, "uuid": "hidden"},
        {"object_id": 501},
        {"object_id": 502, "uuid": ""},
    ]
    savanna = [
        {
            "object_id": k,
            "geom": wkb,
            "view_date": day,
            "class_name": CLEARING,
            "uuid": f"s{k}",
        }
        for k, (wkb, day) in enumerate(zip(EXPORTED_WKB, cycle([LATER.date(), None])))
    ]
    savanna += [
        savanna[0] | overrides
        for overrides in ({"object_id": None}, {"object_id": 5}, *[{}] * 8)
    ]
    changes = [
        {
            "change_id": k,
            "object_id": object_id,
            "change_kind": kind,
            "changed_at": ENTERED_AT + timedelta(hours=hour),
            "received_at": ENTERED_AT + timedelta(hours=hour + delay),
            "ogr_geometry": stored(shape),
        }
        | (
            {
                "class_name": CLEARING,
                "data_img": LATER if k % 5 else LAST_MOMENT,
                "county_id": k % 3,
            }
            if shape
            else {}
        )
        for k, (object_id, kind, hour, delay, shape) in enumerate(CHANGES, 1)
    ]
    west_ring = ring((-300, -45), (9, -45), (11, 80), (-300, 80))
    east_ring = ring((9, -45), (700, -45), (700, 700), (11, 700), (11, 80))
    return {
        "alerts": alerts,
        "mask_features": [
            {"gid": k, "class_name": name, "geom": stored(shape)}
            for k, (name, shape) in enumerate(FEATURES, -3)
        ],
        "mask_archives": [
            {
                "archive_id": k,
                "file_name": name,
                "delivered_at": ENTERED_AT + timedelta(days=day),
                "zip_bytes": content,
            }
            for k, (name, day, content) in enumerate(DELIVERIES)
        ],
        "production_alerts": alerts[:50] + unmatched_rows,
        "production_mask": [
            *alerts[48:80],
            *[alerts[19]] * 20,
            alerts[60] | {"class_name": None, "uuid": "U61"},
        ],
        "savanna_alerts": [
            *savanna,
            savanna[1] | {"object_id": 99, "view_date": LAST_MOMENT.date()},
        ],
        "alert_changes": changes[::-1] + changes[3:11],
        "alert_history": [{"gid": 14, "classname": "early"}] * 2
        + [{"gid": 800, "view_date": date(2019, 1, 2)}],
        "counties": [
            {
                "county_id": 1,
                "county": "São João",
                "uf": "AA",
                "geom": stored([[west_ring]]),
            },
            {
                "county_id": 2,
                "county": "São João",
                "uf": "B.B",
                "geom": stored([[east_ring]]),
            },
            {
                "county_id": 3,
                "county": "Apart",
                "uf": "AA",
                "geom": stored(box(-300, 300, -200, 400)),
            },
        ],
    }


def scribbled(seed: int, n_alerts: int) -> dict[str, list[dict]]:
    """Generate random alerts and features on a lattice where every fourth line is a grid cell boundary."""
    rng = np.random.default_rng(seed)
    max_offset = 2 * math.isqrt(n_alerts)

    def make_shape() -> list:
        return stored(
            random_lattice_shape(
                rng, 8, complex(*rng.integers(-max_offset, max_offset, 2))
            )
        )

    alerts = [
        {
            "object_id": k,
            "class_name": CLASSES[k % 2],
            "data_img": LATER + timedelta(k % 3),
            "ogr_geometry": make_shape(),
        }
        for k in range(n_alerts)
    ]
    classes = zip(range(n_alerts), cycle(["d2023", "d2023", None, "d2022", "r2023"]))
    features = [
        {"gid": k, "class_name": name, "geom": make_shape()} for k, name in classes
    ]
    return {"alerts": alerts, "mask_features": features, "counties": rows()["counties"]}


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
