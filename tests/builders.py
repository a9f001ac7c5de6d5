"""Builders for small test tables. All names, readings and corrupted values are synthetic."""

import csv
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysift.functions.conditions import CLASSES
from skysift.schema import DESCRIPTION, MEASURES, SERIES
from skysift.sources.tables import TABLE_SCHEMAS

CITY_ROWS = [
    ("alder", "Northland", "50.5", "8"),
    ("alder", "Northland", "50.5", "8"),
    ("St. Birch", "Southland", "10", "1"),
    ("St. Birch", "Southland", " 9 ", "2e1"),
    ("St. Birch", "Westland", "1", "1"),
    ("cèdre, `east`", "Ōstland", "-33.25", "+151"),
    ("Alder ", "Northland", "0", "0"),
    ("dogwood", "Northland", None, "3"),
    ("dogwood", "", "2", "3"),
    ("silent", "Northland", "1", "1"),
    ("", "Northland", "1", "1"),
    (None, "Northland", "1", "1"),
    ("City", "Country", "Latitude", "Longitude"),
]
WIDE_CITIES = ["alder", "St. Birch", "cèdre, `east`", "dogwood", "elm"]

# The first two fall in a DST gap and a DST overlap in the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
    "0000-01-01 00:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    " 2024-01-01 10:00:00",
    "datetime",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    *(" 7 ", "+.5", "5.", "1E2", "-9999", "-0"),
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1.5f",
        "0x1p3",
        "\t3",
        "3\n",
        "٣",
        None,
    ),
]
DESCRIPTIONS = [
    *(
        "SQUALLS",
        "rain and snow",
        "snow grains",
        "sleet",
        "few clouds",
        "mist clearing",
        "unclear",
    ),
    *(
        'Sun ☀, "bright"\nall day \\',
        "RAİN",
        "ſnow",
        "Smoke",
        "SMOKE",
        "FUMÉE",
        " ",
        "",
        None,
    ),
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named standard table."""
    return _to_arrow_table(rows, TABLE_SCHEMAS[name])


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string, a StructType or a standard table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_report(
    report_id: int, received_at: str, time: str, temperature: str = "280", **overrides
) -> tuple:
    """Build a raw report for the city alder, valid unless ``overrides`` set invalid values."""
    raw_fields = {
        "datetime": time,
        "city": "alder",
        **dict.fromkeys(MEASURES, "1"),
        DESCRIPTION: "rain",
    }
    raw_fields |= {"temperature": temperature, **overrides}
    return (report_id, datetime.fromisoformat(received_at), *raw_fields.values())


def make_labelled_rows(
    n_rows: int, seed: int, city: str = "alder", classes=CLASSES
) -> list[tuple]:
    """Generate observations where humidity is the only feature that predicts the class.

    Humidity has fewer distinct values than a random forest has bins, so no bin spans two classes.
    """
    rng = random.Random(seed)
    rows = []
    for hour in range(n_rows):
        label = rng.randrange(len(classes))
        temperature, pressure, direction, speed = (
            rng.uniform(1, 100) for _ in range(4)
        )
        humidity = 15.0 * label + rng.choice([0, 2, 5])
        measures = (temperature, humidity, pressure, direction, speed)
        timestamp = datetime(2010, 1, 1) + timedelta(hours=hour, minutes=seed)
        rows.append(
            (timestamp, city, "Northland", 50.1, 8.0, *measures, classes[label])
        )
    return rows


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all tables except the files table, with nulls, duplicates, ties and malformed values."""
    rng = random.Random(7)
    start = datetime(2020, 12, 20)
    timestamps = [
        str(start + timedelta(hours=rng.randrange(1000))) for _ in range(40)
    ] + EDGE_CASE_TIMESTAMPS

    def make_value(series: str) -> str | None:
        if series == DESCRIPTION:
            return rng.choice(DESCRIPTIONS)
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_NUMBERS)
        return f"{rng.uniform(0, 1100):.2f}"

    def make_wide_table(series: str) -> pa.Table:
        series_timestamps = [
            ts
            for ts in timestamps
            for _ in range(rng.choices([0, 1, 2], [1, 30, 4])[0])
        ]
        city_columns = {
            city: [make_value(series) for _ in series_timestamps]
            for city in rng.sample(WIDE_CITIES, 5)
        }
        return pa.table({"datetime": series_timestamps, **city_columns})

    reports = [
        (
            report_id,
            datetime(2024, 12, 1) + timedelta(days=rng.randrange(60)),
            rng.choice(timestamps),
            rng.choice([*WIDE_CITIES, "alder", "alder", "ALDER", "", None]),
            *map(make_value, (*MEASURES, DESCRIPTION)),
        )
        for report_id in range(900)
    ]
    reports.append(make_report(900, "2020-12-19", "2020-12-20 10:00:00", city="Alder "))
    return {
        **{series: make_wide_table(series) for series in SERIES},
        "city_attributes": table("city_attributes", CITY_ROWS),
        "station_reports": table("station_reports", reports + reports[::9]),
        "training_set": table(
            "training_set", _make_edge_case_split(1, CLASSES[:5], "only trained")
        ),
        "testing_set": table(
            "testing_set", _make_edge_case_split(2, CLASSES, "only tested")
        ),
        "predictions": table("predictions", _make_edge_case_predictions(rng)),
    }


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    """Write each table as a Parquet file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_raw_files(data_dir: str, output_dir: Path) -> str:
    """Export the seven raw tables in ``data_dir`` as plain CSV files, as an external tool would."""
    for name in (*SERIES, "city_attributes"):
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        if name == "city_attributes":
            arrow_table = arrow_table.rename_columns(
                [column.title() for column in arrow_table.column_names]
            )
        write_csv_file(arrow_table, output_dir / f"{name}.csv")
    return str(output_dir)


def write_csv_file(arrow_table: pa.Table, path: Path) -> str:
    """Write a table to a single CSV file without using Spark."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, arrow_table.column_names)
        writer.writeheader()
        writer.writerows(arrow_table.to_pylist())
    return str(path)


def _make_edge_case_split(
    seed: int, classes: tuple[str, ...], split_only_city: str
) -> list[tuple]:
    rows = make_labelled_rows(60, seed, classes=classes)
    for city in ("", ' Birch, "upper" ', "😀", "\uffee", "007", "__unknown"):
        rows += make_labelled_rows(4, seed + len(rows), city, classes[seed : seed + 2])
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250)
    measures = (1e-7, 0.0, 1e3, 0.0, 1 / 3)
    return (
        rows
        + rows[:5]
        + [
            (
                timestamp,
                split_only_city,
                split_only_city,
                50.1,
                0.0,
                *measures,
                "rainy",
            ),
            (timestamp, "alder", "", 50.1, 3.0, *measures, "foggy"),
            (timestamp, "alder", "Northland", 50.1, 8.0, *measures, "Sunny"),
            (timestamp, "alder", "Northland", 50.1, 8.0, *measures, ""),
            (timestamp, "faulty", "Northland", math.nan, 8.0, *measures, "rainy"),
            (timestamp, "overflow", "Northland", 50.1, -math.inf, *measures, "rainy"),
        ]
    )


def _make_edge_case_predictions(rng: random.Random) -> list[tuple]:
    labels = ["rainy", "Rainy", "sunny", ""]
    rows = [
        (
            rng.choice(["a", "B", "é"]),
            rng.choice([0, 1, 2, None]),
            datetime(2006, 1, 31, 23, 30) + timedelta(days=rng.randrange(90)),
            rng.choice(["alder", "elm"]),
            rng.choice([*labels, "never predicted", None]),
            rng.choice([*labels, "never actual"]),
        )
        for _ in range(300)
    ]
    timestamp = datetime(2006, 4, 2, 2, 30)
    return (
        rows
        + rows[:20]
        + [
            ("wrong", 0, timestamp, "alder", "rainy", "sunny"),
            ("also wrong", 1, timestamp, "alder", "sunny", "rainy"),
            ("unlabelled", 0, timestamp, "alder", None, "rainy"),
        ]
    )


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
