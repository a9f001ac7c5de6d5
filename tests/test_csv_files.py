"""Tests for mixed-format export folders against a reference parser. Corrupt files are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from skysift.jobs.merging import merge_folders
from skysift.operators.csv_files import parse_files
from skysift.plans import files
from skysift.schema import OBSERVATION_COLUMNS
from skysift.session import clone_session
from skysift.sources.exports import read_export_files, stream_export_files
from skysift.streaming.io import StreamTarget
from tests import builders, plain_csv
from tests.comparison import collect_rows

EDGE_CASE_FILES = [
    ("mixed", "a.csv", b"city,country\nalder,North\nalder,North\n"),
    (
        "mixed",
        "b.csv",
        b'\xef\xbb\xbfcountry,city,note\r\n\r\n South ,"elm, ""old""","a\r\nb"\r\n',
    ),
    ("mixed", "c.csv", "city\tcountry\nMontréal, 😀\n".encode("utf-16")),
    ("mixed", "d.csv", "\ufeffcity\tcity\tCity\n\t2\t3".encode("utf-16-be")),
    ("mixed", "e.csv", b"only header,\n"),
    ("mixed", "f.csv", b'note\n"' + b'long ""text"",\n' * 20_000 + b'"\n'),
    ("one column/ä=1", "a.csv", b'city\n""\n \nx"y\\\x00\n'),
    ("broken", "empty.csv", b""),
    ("broken", "blank.csv", b"\xef\xbb\xbf\n\r\n"),
    ("broken", "latin.csv", "city\nMontréal\n".encode("latin-1")),
    ("broken", "cut.csv", "city\nelm".encode("utf-16")[:-1]),
    ("broken", "surrogate.csv", b"\xff\xfea\x00\x00\xd8b\x00"),
    ("broken", "open.csv", b'city\n"elm\n'),
    ("broken", "wide.csv", b"city\nelm,\n"),
    ("no csv", "a.CSV", b"city\nelm\n"),
]


def with_file_ids(entries) -> list[tuple]:
    return [(file_id, *entry) for file_id, entry in enumerate(entries)]


@pytest.fixture(params=["odd", "sample"])
def exports(request, tmp_path, larger_sample_dir):
    """Return a data directory and the rows of its csv_files table."""
    data_dir = larger_sample_dir
    if request.param == "odd":
        table = builders.table("csv_files", with_file_ids(EDGE_CASE_FILES))
        data_dir = builders.write_tables({"csv_files": table}, tmp_path / "tables")
    rows = pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    return data_dir, [tuple(row.values()) for row in rows]


def count_records_by_folder(entries) -> Counter:
    return Counter(
        (folder, frozenset(record.items()))
        for *_, folder, name, content in entries
        for record in plain_csv.parse_records(name, content)
    )


def read_merged_files(output_dir: Path) -> list[tuple]:
    return [
        (unquote_plus(f.stem), f.name, f.read_bytes())
        for f in output_dir.glob("merged/[!._]*")
    ]


def test_parsing_matches_reference_parser_on_random_files(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        " ",
        ",",
        ",",
        "\t",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        ";",
        "\ufeff",
    ]
    entries = list(EDGE_CASE_FILES)
    for _ in range(4000):
        text = rng.choice(["", "a,b\tc,d\te\n"]) + "".join(rng.choices(fragments, k=10))
        codec = rng.choice(["utf-8", "utf-8", "utf-16-le", "utf-16-be"])
        content = (rng.choice(["", "\ufeff", "\ufeff"]) + text).encode(codec)
        entries.append(
            ("random", "a.csv", content[: len(content) - rng.choice([0, 0, 1, 2])])
        )
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xd8\xdc\xe0\xed\xf0\xf4\xf5"
    for n, bom in product((2, 3, 4), (b"", b"\xff\xfe", b"\xfe\xff")):
        sequences = {bytes(rng.choices(boundary_bytes, k=n)) for _ in range(3000)}
        entries += [
            ("bytes", "a.csv", bom + sequence) for sequence in sorted(sequences)
        ]
    parsed_df = parse_files(
        builders.make_df(spark, with_file_ids(entries), "csv_files").repartition(4)
    )
    actual = sorted(
        collect_rows(parsed_df.select("file_id", "status", "header", "records"))
    )
    assert actual == with_file_ids(
        plain_csv.read(name, content) for _, name, content in entries
    )


def test_reports_status_and_counts_for_each_file(spark, exports):
    data_dir, entries = exports
    expected = []
    for *keys, content in entries:
        status, header, records = plain_csv.read(keys[2], content)
        expected.append(
            (*keys, status, header and len(header), header and len(records))
        )
    assert sorted(collect_rows(files.csv_encoding_fallback(spark, data_dir))) == sorted(
        expected
    )


def test_merge_writes_one_csv_per_folder_with_all_records(spark, exports, tmp_path):
    data_dir, entries = exports
    expected = count_records_by_folder(entries)
    combined_df = files.combine_csv_folders(spark, data_dir, str(tmp_path / "out"))
    assert Counter(collect_rows(combined_df)) == Counter(
        (folder, *map(dict(record).get, OBSERVATION_COLUMNS))
        for folder, record in expected.elements()
    )
    output_files = read_merged_files(tmp_path / "out")
    assert count_records_by_folder(output_files) == expected
    columns = defaultdict(set)
    for _, folder, name, content in entries:
        columns[folder].update(plain_csv.read(name, content)[1] or [])
    headers = sorted(
        (folder, sorted(plain_csv.read(*file)[1])) for folder, *file in output_files
    )
    assert headers == sorted(
        (folder, sorted(names)) for folder, names in columns.items() if names
    )


def test_stacked_records_preserve_all_columns(spark, exports):
    data_dir, entries = exports
    actual = Counter(
        (
            folder,
            frozenset(pair for pair in zip(columns, fields, strict=True) if pair[1]),
        )
        for folder, _, _, columns, fields in collect_rows(
            files.stacked_records(spark, data_dir)
        )
    )
    assert actual == count_records_by_folder(entries)


def test_merge_concatenates_part_files_and_overwrites_on_rerun(spark, tmp_path):
    entries = with_file_ids(
        ("_big", f"{n}.csv", f"id,c{n % 2}\n{n},x\n".encode()) for n in range(400)
    )
    session = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500"}
    )
    merge_folders(
        builders.make_df(session, entries, "csv_files").repartition(20), str(tmp_path)
    )
    output_files = read_merged_files(tmp_path)
    ((_, name, content),) = output_files
    assert (name, content.count(b"id,c0,c1")) == ("%5Fbig.csv", 1)
    assert count_records_by_folder(output_files) == count_records_by_folder(entries)

    result = merge_folders(
        builders.make_df(spark, with_file_ids(EDGE_CASE_FILES), "csv_files"),
        str(tmp_path),
    )
    assert {folder for folder, *_ in read_merged_files(tmp_path)} == {
        "mixed",
        "one column/ä=1",
    }
    assert sorted(collect_rows(result.folders)) == [
        ("broken", "failed", 0, 7, 0, 0, None),
        ("mixed", "merged", 6, 0, 6, 6, "mixed.csv"),
        ("no csv", "failed", 0, 0, 0, 0, None),
        ("one column/ä=1", "merged", 1, 0, 3, 1, "one+column%2F%C3%A4%3D1.csv"),
    ]
    reasons = Counter(row.reason for row in result.skipped.collect())
    assert reasons == {"empty": 2, "undecodable": 3, "malformed": 2}


def test_folder_schemas_report_counts_and_inferred_types(spark, tmp_path):
    entries = [
        ("f", "a.csv", b"n,x,t,mixed,n\n1,1,2020-01-01 00:00:00,1,text\n -2 ,2e3\n"),
        ("f", "b.csv", b"mixed,none\n2020-01-01 00:00:00,\n"),
        ("f", "header.csv", b"n,lonely\n"),
        ("f", "malformed.csv", b"n,unseen\nx,y,z\n"),
        ("g", "header.csv", b"n\n"),
    ]
    table = builders.table("csv_files", with_file_ids(entries))
    data_dir = builders.write_tables({"csv_files": table}, tmp_path)
    assert sorted(collect_rows(files.csv_folder_schemas(spark, data_dir))) == [
        ("f", "lonely", 1, 0, 3, "empty"),
        ("f", "mixed", 2, 2, 1, "text"),
        ("f", "n", 2, 2, 1, "integer"),
        ("f", "none", 1, 0, 3, "empty"),
        ("f", "t", 1, 1, 2, "time"),
        ("f", "x", 1, 2, 1, "number"),
        ("g", "n", 1, 0, 0, "empty"),
    ]


def test_reads_export_files_in_batch_and_streaming_modes(spark, tmp_path):
    root = tmp_path / "my exports"
    entries = [
        (".", "top.txt", b"note"),
        ("_old", "_c.csv", b"city\nalder\n"),
        ("a b+%20", "zero #1.csv", b""),
        ("a b+%20/deeper", "é (1).csv", b"city\nelm\n"),
    ]
    for folder, name, content in entries:
        (root / folder).mkdir()
        (root / folder / name).write_bytes(content)
    batch_rows = collect_rows(read_export_files(spark, f"{root}/"))
    assert sorted(row[1:] for row in batch_rows) == entries

    target = StreamTarget(str(tmp_path / "job"))
    target.append(stream_export_files(spark, str(root)), "files").awaitTermination()
    streamed_rows = collect_rows(spark.read.parquet(target.path("files")))
    assert sorted(streamed_rows) == sorted(
        row for row in batch_rows if row[3] and row[1] != "_old"
    )
