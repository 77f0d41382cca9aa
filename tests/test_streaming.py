"""Test that streams match batch results regardless of micro-batch boundaries or interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import compress, groupby
from operator import itemgetter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import substring_index, url_decode

from blocktime.catalog import discover_jobs
from blocktime.operators.categories import NAMES
from blocktime.plans.modelling import score_upcoming_flights
from blocktime.session import BATCH_BYTES, SHUFFLE_PARTITIONS_KEY
from blocktime.sources import tables
from blocktime.sources.datasets import MissingInputError
from blocktime.streaming import deliveries, messages, runner
from blocktime.streaming.scoring import stream_score_upcoming
from tests import awkward_data
from tests.helpers import (
    VALID_RECORD,
    assert_matches_sql,
    backdate_file,
    run_reference_sql,
    has_known_categories,
    make_flight_rows,
    stops_at_write_to,
    write_table,
)


@pytest.mark.parametrize(
    ("job", "input_table", "output_table"),
    [
        ("stream_clean_flights", "flight_updates", "clean_messages"),
        ("stream_latest_flights", "flight_updates", "latest_flights"),
        ("stream_origin_daily_delays", "flight_updates", "origin_daily_delays"),
        ("stream_delay_by_airline_hour", "flights", "delay_by_airline_hour"),
        ("stream_model_confusion", "model_predictions", "model_confusion"),
    ],
)
def test_stream_resumes_after_interruptions(
    spark, configure, tmp_path, out, job, input_table, output_table
):
    def run_job():
        return discover_jobs()[job](spark, str(tmp_path), out.folder)

    configure(BATCH_BYTES.name, 1)
    rows = awkward_data.make_tables()[input_table]
    write_table(tmp_path, input_table, rows[0::3])
    assert_matches_sql(run_job(), job, tmp_path)

    write_table(tmp_path, input_table, rows[1::3])
    write_table(tmp_path, input_table, rows[2::3])
    for stop_after_write in (False, True):
        with stops_at_write_to(output_table, stop_after_write):
            run_job()
    assert_matches_sql(run_job(), job, tmp_path)
    assert out.table(output_table).next_version() == 3


@pytest.mark.parametrize(
    ("job", "output_table"),
    [
        ("stream_latest_flights", "message_ids"),
        ("stream_origin_daily_delays", "applied_messages"),
    ],
)
def test_stream_resumes_after_table_compaction(
    spark, configure, monkeypatch, tmp_path, out, job, output_table
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    configure(BATCH_BYTES.name, 1)
    rows = awkward_data.make_tables()["flight_updates"]
    write_table(tmp_path, "flight_updates", rows[0::4])
    discover_jobs()[job](spark, str(tmp_path), out.folder)
    for start in (1, 2, 3):
        write_table(tmp_path, "flight_updates", rows[start::4])
    with stops_at_write_to(output_table, after=True):
        discover_jobs()[job](spark, str(tmp_path), out.folder)
    assert_matches_sql(
        discover_jobs()[job](spark, str(tmp_path), out.folder), job, tmp_path
    )
    assert out.table(output_table).superseded_folders()


@pytest.mark.parametrize(
    ("job", "input_table"),
    [
        ("stream_clean_flights", "flight_updates"),
        ("stream_latest_flights", "flight_updates"),
        ("stream_origin_daily_delays", "flight_updates"),
        ("stream_delay_by_airline_hour", "flights"),
        ("stream_model_confusion", "model_predictions"),
        ("stream_csv_files", "flight_csv_lines"),
    ],
)
def test_stream_processes_file_backdated_by_a_year(
    spark, tmp_path, out, job, input_table
):
    rows = awkward_data.make_tables()[input_table]
    is_late = [
        row.get("file_name", i % 2) in ("large.csv", 1) for i, row in enumerate(rows)
    ]
    write_table(
        tmp_path, input_table, [row for row, late in zip(rows, is_late) if not late]
    )
    discover_jobs()[job](spark, str(tmp_path), out.folder)
    backdate_file(write_table(tmp_path, input_table, list(compress(rows, is_late))))
    assert_matches_sql(
        discover_jobs()[job](spark, str(tmp_path), out.folder), job, tmp_path
    )


def test_csv_delivery_can_span_micro_batches(spark, configure, awkward_source, out):
    configure(BATCH_BYTES.name, 1)
    counts = deliveries.stream_csv_files(spark, awkward_source, out.folder)
    assert_matches_sql(counts, "stream_csv_files", awkward_source)
    assert out.table("file_counts").next_version() == 2


def test_stream_keeps_default_shuffle_partitions_on_cluster(
    spark, configure, small_source, out
):
    configure(SHUFFLE_PARTITIONS_KEY, 8)
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    partition_counts = []

    def record_partitions(batch_df, _):
        partition_counts.append(batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))

    with mock.patch.object(runner, "is_local", return_value=False):
        runner.run_stream(
            runner.read_stream(spark, small_source, "flights"), record_partitions, out
        )
    assert partition_counts == ["200"]


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path, out):
    job = "stream_delay_by_airline_hour"
    rows = awkward_data.make_tables()["flights"]
    write_table(tmp_path, "flights", rows[:100])
    write_table(tmp_path / "on its way", "flights", rows[100:])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            discover_jobs()[job], spark, str(tmp_path), out.folder, "200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            [late_file] = (tmp_path / "on its way" / "flights.parquet").iterdir()
            (tmp_path / "flights.parquet" / late_file.name).hardlink_to(late_file)
            # Wait twice: a file listing started before this file arrived may end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert_matches_sql(future.result(), job, tmp_path)


def test_incoming_csv_files_are_ingested_exactly_once(
    spark, awkward_source, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = awkward_data.make_tables()["flight_csv_lines"]
    lines.sort(key=itemgetter("file_name", "line_no"))
    files = {
        name: "\n".join(line["line_text"] for line in file_lines)
        for name, file_lines in groupby(lines, itemgetter("file_name"))
        if name != "no header.csv"
    }
    (landing_dir / "quoted.csv").write_text(files.pop("quoted.csv"), encoding="utf-8")
    with stops_at_write_to("file_counts"):
        deliveries.stream_csv_files(spark, str(landing_dir), out.folder)
    for name, text in files.items():
        (landing_dir / name).write_text(text, encoding="utf-8")
        backdate_file(landing_dir / name)
    counts = deliveries.stream_csv_files(spark, str(landing_dir), out.folder)

    counts = counts.withColumn(
        "file_name", url_decode(substring_index("file_name", "/", -1))
    )
    assert_matches_sql(counts, "stream_csv_files", awkward_source)
    assert out.read("clean_flights").count() == sum(
        row.clean_flights for row in counts.collect()
    )
    audit = run_reference_sql("csv_file_audit", awkward_source).query(
        "file_name != 'no header.csv'"
    )
    assert out.read("malformed_lines").count() == audit.malformed_lines.sum()


def test_every_message_is_either_accepted_or_quarantined(spark, awkward_source, out):
    clean_df = messages.stream_clean_flights(spark, awkward_source, out.folder)
    output_ids = [
        row.update_id
        for row in clean_df.collect() + out.read("rejected_messages").collect()
    ]
    input_ids = {
        message["update_id"] for message in awkward_data.make_tables()["flight_updates"]
    }
    assert sorted(output_ids) == sorted(input_ids)


@pytest.mark.parametrize("job", ["stream_csv_files", "stream_latest_flights"])
def test_stream_raises_on_missing_input(spark, tmp_path, job):
    with pytest.raises(MissingInputError):
        discover_jobs()[job](spark, str(tmp_path / "absent"))


def test_streaming_scores_match_batch_scores_from_saved_model(spark, tmp_path, out):
    data = awkward_data.make_tables()
    source = str(tmp_path)
    timetable = data["upcoming_flights"]
    write_table(tmp_path, "flights", data["flights"])
    write_table(tmp_path, "upcoming_flights", timetable[:300])
    with stops_at_write_to("scored_timetable", after=True):
        stream_score_upcoming(spark, source, out.folder)
    historical_flights = run_reference_sql("clean_strict", source)
    write_table(
        tmp_path, "flights", [{**VALID_RECORD, "flight_id": 10**9, "airline": "New"}]
    )
    backdate_file(write_table(tmp_path, "upcoming_flights", timetable[300:]))
    streamed = (
        stream_score_upcoming(spark, source, out.folder).sort("schedule_id").toPandas()
    )

    assert out.table("model").next_version() == 1
    batch_df = score_upcoming_flights(spark, source, model=out.path("model"))
    assert (
        batch_df.sort("schedule_id").toPandas().equals(streamed.drop(columns="alert"))
    )
    assert list(streamed.alert) == [
        None if np.isnan(s) else s >= 0.55 for s in streamed.score
    ]

    completed_flights = make_flight_rows(
        [{**row, "cancelled": 0, "diverted": 0} for row in timetable]
    )
    write_table(tmp_path / "flown", "flights", completed_flights)
    valid_flights = run_reference_sql("clean_strict", tmp_path / "flown")
    is_known = has_known_categories(valid_flights, historical_flights, NAMES)
    status_by_id = dict(
        zip(valid_flights.flight_id, np.where(is_known, "scored", "unseen"))
    )
    assert list(streamed.status) == [
        status_by_id.get(i, "invalid") for i in range(len(timetable))
    ]
    assert (streamed.score.notna() == (streamed.status == "scored")).all()
