"""Tests for CSV ingestion and export. All CSV data, valid or malformed, is synthetic."""

import csv
import gzip
import re
from datetime import date
from math import inf, nan
from pathlib import Path
from random import Random

import pytest

from blocktime.functions.csv_fields import split_fields
from blocktime.operators import csv_records
from blocktime.plans import ingest, reports
from blocktime.schema import RECORD_COLUMNS
from blocktime.sources import csv_export
from blocktime.sources.csv_files import read_csv_files
from blocktime.sources.datasets import MissingInputError, read_deliveries, read_flights
from blocktime.sources.literals import create_literal_df
from blocktime.streaming.deliveries import stream_csv_files
from tests.awkward_data import format_csv_line
from tests.helpers import (
    assert_matches_sql,
    measured_work,
    make_flight_rows,
    get_query_plan,
    stops_at_write_to,
    write_table,
)

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def split(spark, lines: list[str]) -> list[list[str] | None]:
    lines_df = create_literal_df(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in lines_df.select(split_fields("line")).collect()]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(2)
    rows = [
        ["".join(rng.choices('a ,"\\\té😀', k=rng.randrange(5))) for _ in range(width)]
        for width in rng.choices(range(2, 7), k=500)
    ]
    rows.append(["a", '",' * 100_000, "b"])
    lines = [
        format_csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in rows
    ]
    assert split(spark, lines) == rows


def test_split_fields_returns_null_for_unclosed_quote(spark):
    assert split(spark, ['a,"b', '"a""', '"']) == [None, None, None]


def test_split_fields_returns_null_for_text_after_closing_quote(spark):
    assert split(spark, ['"A"x"B"', 'a,"b" ', 'a "b" c']) == [None, None, ['a "b" c']]


def test_lines_are_numbered_across_input_splits(spark, configure, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 3001)]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "plain.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (tmp_path / "deeper" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "notes.txt").write_text(lines[0])
    configure("spark.sql.files.maxPartitionBytes", 4096)
    configure("spark.sql.files.openCostInBytes", 1)
    csv_files = read_csv_files(spark, str(tmp_path))
    rows = csv_files.lines.collect()
    assert sorted(row.line_id for row in rows) == list(range(1, 6002))
    assert all(row.line_text == f"line {row.line_no}" for row in rows)
    assert [row.header for row in csv_files.headers.collect()] == ["line 1"] * 3

    configure("spark.sql.files.maxPartitionBytes", 5000)
    with pytest.raises(Exception, match="changed between two scans"):
        csv_files.lines.select("line_no").collect()


def test_every_input_file_is_loaded_or_reported(spark, tmp_path_factory, out):
    landing_dir = tmp_path_factory.mktemp("landing")
    content = b"ORIGIN\nAAA"
    for name in ("a.csv", "b.Csv", "c.txt", "part-0000", "_draft.csv", "_SUCCESS"):
        (landing_dir / name).write_bytes(content)
    (landing_dir / "D.CSV.gz").write_bytes(gzip.compress(content))

    assert ingest.ingest_csv(spark, str(landing_dir), out.folder).count() == 5
    assert [Path(name).name for name in out.figures()["hidden_files"]] == ["_draft.csv"]
    audit = ingest.csv_file_audit(spark, str(landing_dir)).collect()
    assert len(audit) == 6
    assert [Path(row.file_name).name for row in audit if not row.loaded_records] == [
        "_draft.csv"
    ]
    assert stream_csv_files(spark, str(landing_dir)).count() == 5
    for name in ("part-0000", "_draft.csv"):
        assert read_flights(spark, str(landing_dir / name)).select(
            "origin"
        ).collect() == [("AAA",)]


def test_export_partitions_by_month_and_quarantines_unexportable_rows(
    spark, tmp_path, out
):
    exportable = [
        {"airline": ' A, "B" \\', "arr_delay": nan, "distance": 0.1 + 0.2},
        {"fl_date": None, "origin": "", "dest": '"', "dep_time": 1e-300},
        {"fl_date": date(1, 2, 3)},
    ]
    write_table(
        tmp_path,
        "flights",
        make_flight_rows([*exportable, {"dest": "A\nB"}, {"dep_delay": -inf}]),
    )
    with stops_at_write_to("monthly_csv"):
        ingest.export_flights_csv(spark, str(tmp_path), out.folder)
    reloaded_df = ingest.export_flights_csv(spark, str(tmp_path), out.folder)

    assert_matches_sql(reloaded_df, "export_flights_csv", tmp_path)
    assert out.figures()["rows"] == {"written": 3, "set_aside": 2, "read_back": 3}
    reasons_df = out.read("set_aside").select("flight_id", "unfit_column")
    assert sorted(reasons_df.collect()) == [(3, "dest"), (4, "dep_delay")]
    partitions = {
        file.parent.name for file in Path(out.figures()["csv_folder"]).rglob("*.csv")
    }
    assert partitions == {"month=2023-01", "month=undated", "month=0001-02"}


def test_export_fails_on_reconciliation_mismatch(spark, monkeypatch, tmp_path):
    write_table(tmp_path, "flights", make_flight_rows([{"airline": 'A "B"'}]))
    monkeypatch.setitem(csv_export.WRITE_OPTIONS, "escape", "\\")
    with pytest.raises(RuntimeError, match="does not add up"):
        ingest.export_flights_csv(spark, str(tmp_path))


def test_csv_round_trip_preserves_flights(spark, small_source, tmp_path):
    records_df = (
        read_flights(spark, small_source).select(*RECORD_COLUMNS).replace("", None)
    )
    csv_dir = str(tmp_path / "csv")
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    records_df.repartition(3).write.csv(
        csv_dir, header=True, escape='"', **no_trim_options
    )
    loaded_df = read_flights(spark, csv_dir).select(*RECORD_COLUMNS)
    assert loaded_df.count() == records_df.count()
    assert loaded_df.exceptAll(records_df).isEmpty()


def test_malformed_lines_are_quarantined_exactly_once_after_retry(spark, tmp_path, out):
    lines = [
        "ORIGIN,DISTANCE",
        "AAA,1",
        "AAA,far",
        '"AAA,2',
        "AAA",
        "",
        "ORIGIN,DISTANCE",
    ]
    lines += ["AAA,1e999", '"A"x"B",3']
    source = tmp_path / "delivery.csv"
    source.write_text("\n".join(lines))
    with stops_at_write_to("malformed_lines"):
        ingest.ingest_csv(spark, str(source), out.folder)
    ingest.ingest_csv(spark, str(source), out.folder)

    quarantine_df = out.read("malformed_lines").select("line_no", "reason", "line_text")
    assert sorted(quarantine_df.collect()) == [
        (3, "bad value in distance", "AAA,far"),
        (4, "open quote", '"AAA,2'),
        (5, "wrong field count", "AAA"),
        (8, "bad value in distance", "AAA,1e999"),
        (9, "text after a quote", '"A"x"B",3'),
    ]
    assert out.figures()["lines"] == {"loaded": 1, "malformed": 5, "skipped": 2}
    assert read_flights(spark, out.folder).select("origin", "distance").collect() == [
        ("AAA", 1.0)
    ]


def test_parser_codegen_stays_below_jit_method_limit(spark, configure, small_source):
    configure("spark.sql.adaptive.enabled", False)
    csv_files = read_deliveries(spark, small_source)
    for df in (csv_records.parse_lines(csv_files), csv_records.audit_files(csv_files)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_missing_input_error_names_the_dataset(spark, tmp_path):
    with pytest.raises(MissingInputError, match="No flights found"):
        reports.delay_by_hour(spark, str(tmp_path))


def test_export_parses_its_files_only_once(spark, tmp_path, out):
    write_table(tmp_path, "flights", make_flight_rows([{}] * 3))
    reloaded_df = ingest.export_flights_csv(spark, str(tmp_path), out.folder)
    for file in Path(out.figures()["csv_folder"]).rglob("*.csv"):
        file.write_text("")
    assert_matches_sql(reloaded_df, "export_flights_csv", tmp_path)


@pytest.mark.parametrize("unfit", [[], [{"dest": "A\nB"}, {"distance": inf}]])
def test_export_counts_rows_without_extra_scans(spark, tmp_path, out, unfit):
    write_table(tmp_path, "flights", make_flight_rows([{}] * 1000))
    write_table(tmp_path, "flights", make_flight_rows(unfit))
    with measured_work(spark) as metrics:
        ingest.export_flights_csv(spark, str(tmp_path), out.folder)
    # Expect three scans: one to read the flights, one to number the lines and one to parse them.
    assert 3000 <= metrics.rows_read < 3100
    assert out.figures()["rows"] == {
        "written": 1000,
        "set_aside": len(unfit),
        "read_back": 1000,
    }
    assert out.read("set_aside").count() == len(unfit)


def test_export_reconciles_edge_case_rows_per_run(spark, tmp_path, out):
    null_row = dict.fromkeys(["flight_id", *RECORD_COLUMNS])
    exportable = [null_row, null_row, *[{"flight_id": 7, "distance": nan}] * 2]
    unexportable = [
        null_row | {"origin": "\r"},
        *[{"flight_id": 7, "distance": -inf}] * 2,
    ]
    runs = [(exportable, unexportable), (exportable, []), ([], unexportable), ([], [])]
    for run_index, (valid, invalid) in enumerate(runs):
        source = tmp_path / str(run_index)
        write_table(source, "flights", make_flight_rows(valid + invalid))
        reloaded_df = ingest.export_flights_csv(spark, str(source), out.folder)
        assert_matches_sql(reloaded_df, "export_flights_csv", source)
        expected_counts = {
            "written": len(valid),
            "set_aside": len(invalid),
            "read_back": len(valid),
        }
        assert out.figures()["rows"] == expected_counts
        assert out.read("set_aside").count() == len(invalid)


def test_export_quarantines_out_of_range_dates_after_retry(spark, tmp_path, out):
    min_day, max_day = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))
    for row in make_flight_rows(
        [{"fl_date": day} for day in (min_day - 1, min_day, max_day, max_day + 1)]
    ):
        write_table(tmp_path, "flights", [row])
    with stops_at_write_to("set_aside"):
        ingest.export_flights_csv(spark, str(tmp_path), out.folder)
    reloaded_df = ingest.export_flights_csv(spark, str(tmp_path), out.folder)
    assert sorted(reloaded_df.select("flight_id").collect()) == [(1,), (2,)]
    reasons_df = out.read("set_aside").select("flight_id", "unfit_column")
    assert sorted(reasons_df.collect()) == [(0, "fl_date"), (3, "fl_date")]


def test_batch_parsing_matches_field_by_field_parsing(spark, tmp_path):
    raw_values = {
        "fl_date": [
            "2023-01-31",
            "2024-02-29",
            "2023-02-29",
            "2023-04-31",
            "1500-03-01",
            "",
        ],
        "airline": [
            "A",
            '"A, ""B"""',
            '""',
            " é\\",
            "\ufeffNA",
            'a"b',
            '"a"b',
            "\0",
            "\udcff",
            "",
        ],
        "crs_dep_time": ["7", "-0", "0012", "2147483648", "+1", '"3"', "0x1", ""],
        "distance": [
            "-0.0",
            "0.30000000000000004",
            "1.0E-7",
            "12",
            "NaN",
            "1e999",
            " 1",
            "1d",
            "",
        ],
        "other": ["x", '"y,z"', "y,z", ""],
    }
    rng = Random(5)
    for num_columns in (1, 2, 3, 4, 5):
        columns = rng.sample(list(raw_values), num_columns)
        rows = [[rng.choice(raw_values[name]) for name in columns] for _ in range(1500)]
        text = "\n".join(map(",".join, [columns, *rows, columns]))
        (tmp_path / f"{num_columns}.csv").write_bytes(
            text.encode(errors="surrogateescape")
        )
    csv_files = read_csv_files(spark, str(tmp_path))
    expected = [
        row
        for row in csv_records.parse_lines(csv_files).collect()
        if row.status == "loaded"
    ]
    actual_df = csv_records.read_records(csv_files)
    assert len(expected) > 1500
    assert sorted(repr(list(row)) for row in actual_df.collect()) == sorted(
        repr([row[name] for name in actual_df.columns]) for row in expected
    )
