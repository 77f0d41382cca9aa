import logging

import pytest

from blocktime import cli
from blocktime.catalog import discover_jobs
from tests.helpers import assert_matches_sql


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, logger="blocktime")


def test_result_is_written_and_logged(spark, small_source, out, caplog):
    cli.main(["delay_by_weekday", small_source, out.folder])
    assert_matches_sql(out.read("result"), "delay_by_weekday", small_source)
    assert "day_name" in caplog.text and "Mon" in caplog.text


@pytest.mark.parametrize(
    "job", ["delay_by_weekday", "delay_by_hour", "delay_by_distance_band"]
)
def test_reports_are_sorted_by_key(spark, small_source, out, caplog, job):
    cli.main([job, small_source, out.folder])
    keys = [row[0] for row in out.read("result").collect()]
    assert len(keys) > 5 and keys == sorted(keys)
    log_lines = caplog.messages[-1].splitlines()[2:]
    assert all(
        line.strip().startswith(str(key))
        for line, key in zip(log_lines, keys, strict=True)
    )


def test_result_written_by_job_is_not_duplicated(spark, small_source, out):
    cli.main(["clean_strict", small_source, out.folder])
    assert out.table("clean_flights").exists() and not out.table("result").exists()


def test_auxiliary_tables_are_written_with_result(spark, small_source, out):
    cli.main(["apply_threshold", small_source, out.folder])
    is_correct_by_model = out.read("result").toPandas().groupby("model_name").is_correct
    accuracy = out.read("accuracy").select("model_name", "accuracy_scored")
    assert dict(accuracy.collect()) == pytest.approx(dict(is_correct_by_model.mean()))
    matrix_totals = out.read("confusion_matrix").groupBy("model_name").sum("cell_rows")
    assert dict(matrix_totals.collect()) == dict(is_correct_by_model.size())


@pytest.mark.parametrize("job", ["compare_models_balanced", "tuned_boosting_seasonal"])
def test_missing_input_exits_with_clear_message(spark, tmp_path, out, job):
    with pytest.raises(SystemExit, match="No flights found at"):
        cli.main([job, str(tmp_path / "absent"), out.folder])


def test_help_lists_every_job():
    help_words = cli.build_parser().format_help().split()
    assert not [name for name in discover_jobs() if name not in help_words]
