"""Builders for small test input tables. All sales, requests and malformed lines are synthetic."""

import csv
import datetime as dt
import io
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dwellmark import presets
from dwellmark.sources.schemas import SALE_SCHEMA, TABLE_SCHEMAS

NAN = float("nan")
NOON = dt.datetime(2026, 2, 1, 12)

# Categories that differ only in case, whitespace or Unicode form, or that need quoting.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Oak",
    "oak",
    "Oak ",
    "Ca\u00f1a",
    "Can\u0303a",
    'a,"b"',
    "\\",
    "\uff5e",
    "\U0001f3e0",
]
EDGE_CASE_STRINGS += ["O'Neil", "${spark.app.name}"]


def make_sale(row_id: int, **overrides) -> dict:
    """Build a sale whose defaults pass every cleaning step, with `overrides` applied."""
    month = overrides.get("batch_month", 202501)
    return {
        "row_id": row_id,
        "batch_month": month,
        "listing_id": f"L{row_id}",
        "property_type": "Residential",
        "property_sub_type": "SingleFamilyResidence",
        "close_price": 500_000.0,
        "close_date": dt.date(month // 100, month % 100, 15),
        "list_price": 510_000.0,
        "living_area": 1500.0,
        "latitude": 34.0,
        "longitude": -118.0,
        "bedrooms_total": 3.0,
        "bathrooms_total_integer": 2.0,
        "lot_size_acres": 0.2,
        "lot_size_area": 8000.0,
        "lot_size_square_feet": 8000.0,
        "parking_total": 2.0,
        "main_level_bedrooms": 1.0,
        "association_fee": 0.0,
        "stories": 1.0,
        "garage_spaces": 2.0,
        "year_built": 1980.0,
        "postal_code": "90210",
        "county_or_parish": "North",
        "city": "Elm",
        "mls_area_major": "1 - Elm",
        "high_school_district": "Elm Unified",
        "flooring": "Wood",
        "levels": "One",
        "association_fee_frequency": "Monthly",
        **dict.fromkeys(presets.FLAG_COLUMNS, False),
        "list_agent_email": "agent@example.com",
        **overrides,
    }


def market(
    count: int, months: Sequence[int] = (202501, 202502, 202503), seed: int = 1
) -> list[dict]:
    """Generate valid sales whose price depends on living area, ZIP prefix and pool, with a little noise."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(count):
        area = rng.uniform(700, 4000)
        zone = rng.randrange(6)
        has_pool = rng.random() < 0.3
        price = 300 * area * math.exp(0.08 * zone + 0.1 * has_pool + rng.gauss(0, 0.05))
        overrides = {
            "close_price": float(round(price, -3)),
            "living_area": area,
            "pool_private_yn": has_pool,
            "postal_code": f"{[900, 901, 915, 929, 940, 961][zone]}{rng.randrange(20):02d}",
            "latitude": 33 + zone + rng.random(),
            "longitude": -117 - rng.random() * 6,
            "high_school_district": f"District {zone * 2 + rng.randrange(3)}",
            "flooring": rng.choice(["Wood", "Tile", "Carpet,Tile"]),
            "levels": rng.choice(
                ["One", "Two", "One,Two", "Two,ThreeOrMore", "MultiSplit", "Loft"]
            ),
            "association_fee_frequency": rng.choice(
                ["Monthly", "Quarterly", "SemiAnnually", "Annually"]
            ),
            "association_fee": rng.choice([0.0, 0.0, 120.0, 355.5]),
            "stories": rng.choice([1.0, 2.0, 3.0]),
            "bedrooms_total": float(rng.randint(1, 5)),
            "lot_size_square_feet": float(rng.randrange(2000, 20000)),
            "year_built": float(rng.randrange(1920, 2028)),
            "view_yn": rng.random() < 0.5,
        }
        rows.append(make_sale(row_id, batch_month=rng.choice(months), **overrides))
    return rows


def make_edge_case_sales(count: int = 1500) -> list[dict]:
    """Generate `market` sales with nulls, NaNs, outliers, sparse ids, and a hot listing id on a third of the rows."""
    rng = random.Random(2)
    edge_case_values = {
        **dict.fromkeys(presets.NUMERIC_COLUMNS, [None, NAN, 0.0, -1.0, 1e7]),
        **dict.fromkeys(
            presets.TEXT_COLUMNS, [None, "Not specified", *EDGE_CASE_STRINGS]
        ),
        **dict.fromkeys([*presets.FLAG_COLUMNS, "property_sub_type"], [None]),
        "latitude": [None, NAN, 0.0, -0.0, 32.5, 42.0, 90.0, -118.0],
        "longitude": [None, NAN, 0.0, -124.5, -114.0, 180.0, 181.0],
        "postal_code": [
            None,
            "",
            "CA",
            "9",
            " 9021",
            "9e2",
            "96200",
            "90210-1234",
            "９００",
        ],
        "listing_id": [None, "", "l1", "L1", "L1 "],
        "property_type": [None, "Land", "residential"],
        "close_date": [None, dt.date(2023, 5, 31)],
    }
    rows = market(count)
    for row in rows:
        row["row_id"] = rng.randrange(-(2**40), 2**61)
        row.update(
            {
                name: rng.choice(values)
                for name, values in edge_case_values.items()
                if rng.random() < 0.03
            }
        )
        row.update(
            {
                name: None
                for name in (*presets.MEDIAN_IMPUTED, *presets.MODE_IMPUTED)
                if rng.random() < 0.2
            }
        )
        if rng.random() < 1 / 3:
            row["listing_id"] = "PENDING"
        if (row["postal_code"] or "").startswith("915"):
            row.update(main_level_bedrooms=None, flooring=None)
    only_in_holdout = make_sale(
        1,
        batch_month=202503,
        postal_code="95000",
        high_school_district="New",
        stories=None,
    )
    return [*rows, only_in_holdout, make_sale(2, postal_code="95100", close_date=None)]


def make_extract(
    rows: Sequence[Mapping],
    columns: Sequence[str] = tuple(SALE_SCHEMA.names),
    **dialect,
) -> list[str]:
    """Serialize `rows` as the lines of a CSV extract."""
    buffer = io.StringIO()
    records = ([row.get(column) for column in columns] for row in rows)
    buffer.write(",".join(columns) + "\n")
    csv.writer(buffer, lineterminator="\n", **dialect).writerows(records)
    return buffer.getvalue().split("\n")[:-1]


def extract_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build rows for the `extract_lines` table from a mapping of file name to lines."""
    return [
        {"file_name": name, "line_no": line_no, "arrived_at": NOON, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_extracts(
    folder: Path, files: Mapping[str, Sequence[str]], line_end: str = "\n"
) -> str:
    """Write each named extract to a file in `folder`, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            line_end.join([*lines, ""]), encoding="utf-8", newline=""
        )
    return str(folder)


def make_edge_case_extracts() -> dict[str, list[str]]:
    """Build extracts covering every kind of file name, header and line that a landing folder may contain."""
    rows = make_edge_case_sales(90)
    reordered_columns = [*reversed(SALE_SCHEMA.names[:30]), "solar_panels"]
    # The malformed lines are synthetic.
    return {
        "HomesSold202504_a.csv": [
            *make_extract(rows[:40]),
            "",
            "too,few",
            '"never closed,1',
        ],
        "HomesSold202504_b.csv": make_extract(
            rows[30:60], reordered_columns, quoting=csv.QUOTE_ALL
        ),
        "HomesSold202505.csv": [
            "listing_id,close_price,close_date,view_yn,count",
            'A,"$640,000",soon,maybe,1',
            "B, 12.5 ,2026-02-30,TRUE,-7",
            "A,N/A,2025-01-31,null,99999999999999999999",
            'NA,1e999,01/15/2026,"",3',
            "C,3d,2025-1-1,n,4,surplus",
            '"D"x,1,,,',
            'E "the lodge",1e3,,,',
        ],
        "HomesSold202506_header_only.csv": make_extract([]),
        "HomesSold202503_again.csv": make_extract(rows[60:70]),
        "HomesSold202513_a.csv": make_extract(rows[70:75]),
        "HomesSold202507_a.csv.tmp": make_extract(rows[75:80]),
        "homessold202507_a.csv": make_extract(rows[80:85]),
    }


def make_edge_case_requests(count: int = 300) -> list[dict]:
    """Generate requests at, inside and outside the form's validation bounds, including duplicates."""
    rng = random.Random(3)
    values = {
        "living_area": [None, NAN, 500.0, 1200.0, 2500.0, 3900.0, 15_000.0, 499.9],
        "bedrooms_total": [None, 1, 2, 4, 10, 11],
        "bathrooms_total_integer": [None, 1.0, 2.5, 3.25],
        "lot_size_square_feet": [None, NAN, 1000.0, 900_000.0],
        "age": [None, 0, 30, 80, 250, -1],
        "association_fee": [None, 0.0, 250.0],
        "pool_private_yn": [None, True, False],
        "high_school_district": [
            None,
            "Not specified",
            "District 1",
            "District 7",
            "District 9",
            "district 1",
            "New",
        ],
        "flooring": [None, "Wood", "Carpet,Tile", "Not specified", ""],
        "zip_prefix": [None, "900", "901", "929", "961", "Not specified", "950"],
    }
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            **{name: rng.choice(options) for name, options in values.items()},
        }
        for request_id in range(count)
    ]
    return [*requests, *requests[:20], *[requests[0]] * 100]


def make_edge_case_estimates(count: int = 400) -> list[dict]:
    """Generate logged estimates with missing values, band-edge prices, a constant-price month and null `log_tree`."""
    rng = random.Random(4)
    rows = []
    for estimate_id in range(count):
        month = rng.choice([202401, 202402, 202403])
        price = (
            333_333.3
            if month == 202403
            else rng.choice([5e5, 1e6, 5e6, rng.uniform(1e5, 8e6)])
        )
        estimates = {
            f"log_{model}": math.log(price) + rng.gauss(0, 0.1)
            for model in presets.MODELS
        }
        row = {
            "estimate_id": estimate_id,
            "batch_month": month,
            "close_price": price,
            **estimates,
            "log_tree": None,
        }
        row["postal_code"] = rng.choice(
            [None, "", "CA", "90210", "90210", "94110", f"9{estimate_id:04d}"]
        )
        row.update(
            {name: rng.choice([None, NAN]) for name in estimates if rng.random() < 0.05}
        )
        if rng.random() < 0.1:
            row["close_price"] = rng.choice([None, NAN, 0.0, -5.0])
        rows.append(row)
    return rows


def tree(
    tree_id: int, splits: Sequence[tuple[str, float, int, int]], leaves: Sequence[float]
) -> dict:
    """Build a `model_trees` row from (feature, threshold, left child, right child) splits."""
    field_names = ("split_feature", "threshold", "left_child", "right_child")
    return {
        "tree_id": tree_id,
        **dict(zip(field_names, map(list, zip(*splits)))),
        "leaf_value": list(leaves),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, populated with the edge cases their schemas allow."""
    return {
        "sold_listings": make_edge_case_sales(),
        "extract_lines": extract_lines(make_edge_case_extracts()),
        "price_requests": make_edge_case_requests(),
        "past_estimates": make_edge_case_estimates(),
        "model_trees": [
            tree(
                7,
                [
                    ("living_area_std", 0.1, 2, 1),
                    ("latitude", 35, -1, -2),
                    ("age", 30, -3, -4),
                ],
                [13, 14, 12, 11],
            ),
            tree(
                2,
                [("zip_prefix_901", 0.5, 1, -1), ("zip_prefix_999", 0.5, -2, -3)],
                [0.25, 0.0, 9.0],
            ),
            tree(
                5, [("high_school_district_target_mean", 8e5, -2, -1)], [0.125, -0.125]
            ),
        ],
        "shore_points": [
            {
                "point_id": 40 - i,
                "latitude": 32.5 + i // 2 * 0.5,
                "longitude": -117.0 - i // 2 * 0.4,
            }
            for i in range(40)
        ],
    }


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def append_parquet_files(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each of the named input tables in `data_dir`, and return that path."""
    for name, rows in tables.items():
        folder = data_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, rows), folder / "_arriving")
        (folder / "_arriving").rename(
            folder / f"part-{len(list(folder.iterdir()))}.parquet"
        )
    return str(data_dir)
