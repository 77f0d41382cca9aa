from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from blocktime.session import TABLE_BUCKETS
from blocktime.sources import files, tables
from blocktime.sources.literals import create_literal_df

TABLE_SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: create_literal_df(spark, values.items(), TABLE_SCHEMA)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(df.collect())


def test_missing_table_reads_as_empty_only_with_known_schema(out):
    assert collect_sorted(out.table("new", TABLE_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        out.read("new")


def test_failed_write_preserves_previous_version(out, rows):
    out.write("table", rows(a=1))
    failing_df = (
        rows(b=2)
        .repartition(1)
        .selectExpr("key", "int(raise_error('cut off')) AS value")
    )
    with pytest.raises(Exception, match="cut off"):
        out.write("table", failing_df)
    assert collect_sorted(out.read("table")) == [("a", 1)]
    out.write("table", rows(c=3))
    assert collect_sorted(out.read("table")) == [("c", 3)]


def test_all_but_the_last_two_versions_are_superseded(out, rows):
    table = out.table("table")
    for expected_count in (0, 0, 1, 2):
        table.replace(rows(a=1))
        assert len(table.superseded_folders()) == expected_count


def test_append_is_idempotent_per_version(out, rows):
    table = out.table("table")
    for version, batch_df in [(0, rows(a=1)), (1, rows(b=2)), (1, rows(b=2))]:
        table.append(batch_df, version)
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted(table.read(version=0)) == [("a", 1)]
    assert collect_sorted(table.added(1)) == [("b", 2)]


def test_upsert_keeps_latest_row_before_and_after_compaction(
    monkeypatch, configure, out, rows
):
    configure(TABLE_BUCKETS.name, 1)
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    table = out.keyed_table("table", ["key"])
    changes = [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {"a": 4},
        {"c": 5},
        {"c": 6},
    ]
    expected = {}
    for version, change in enumerate(changes):
        table.upsert(rows(**change), version)
        expected |= change
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(table.added(3)) == [("a", 4)]
    assert collect_sorted(table.read(version=1)) == [("a", 1), ("b", 2), ("c", 2)]
    assert len(table.superseded_folders()) == 4


def test_untouched_buckets_are_neither_read_nor_rewritten(
    monkeypatch, configure, out, rows
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    table = out.keyed_table("table", ["key"])
    base_values = {f"key{i}": i for i in range(20_000)}
    table.replace(rows(**base_values))
    base_folders = set(table.folders())
    configure(TABLE_BUCKETS.name, 3)
    for version in range(1, 8):
        out.keyed_table("table", ["key"]).upsert(rows(key7=-version), version)

    matched_df = table.look_up(rows(key7=None))
    assert collect_sorted(matched_df) == [("key7", -7)]
    [bucket] = {Path(file).parent.name for file in matched_df.inputFiles()}
    assert len(base_folders) == TABLE_BUCKETS.default and base_folders < set(
        table.folders()
    )
    assert [Path(folder).name for folder in set(table.folders()) - base_folders] == [
        bucket
    ]
    assert collect_sorted(table.read()) == sorted((base_values | {"key7": -7}).items())


def test_empty_upserts_write_no_data(monkeypatch, out, rows):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = out.keyed_table("table", ["key"])
    table.replace(rows(a=1))
    base_folders = table.folders()
    for version in (1, 2, 3):
        table.upsert(rows(), version)
    assert table.folders() == base_folders and table.next_version() == 4


def test_appends_are_compacted_and_read_does_not_list_history(monkeypatch, out, rows):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    table = out.table("table")
    for version in range(30):
        table.append(rows(a=version), version)
        assert table.next_version() == version + 1 and len(table.folders()) <= 5
    with mock.patch.object(files, "_locate", wraps=files._locate) as locate_spy:
        stored_df = table.read()
    assert locate_spy.call_count < 15
    assert collect_sorted(stored_df) == [("a", version) for version in range(30)]


def test_commit_file_cannot_be_overwritten(spark, out):
    files.write_json(spark, out.path("commit.json"), 1)
    with pytest.raises(FileExistsError):
        files.write_json(spark, out.path("commit.json"), 2)
    assert files.read_json(spark, out.path("commit.json")) == 1
