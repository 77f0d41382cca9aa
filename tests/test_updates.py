"""Test that flight updates produce the same tables across incremental, repeated or interrupted runs."""

import pytest

from blocktime.catalog import discover_jobs
from tests import awkward_data
from tests.helpers import assert_matches_sql, stops_at_write_to, write_table


@pytest.mark.parametrize(
    ("job", "table", "stop_after_write"),
    [
        ("merge_flight_updates", "merged_flights", False),
        ("refresh_monthly_delay_rates", "monthly_delay_rates", False),
        ("refresh_monthly_delay_rates", "monthly_delay_rates", True),
    ],
)
def test_incremental_runs_are_resumable_and_idempotent(
    spark, tmp_path, out, job, table, stop_after_write
):
    def run_job():
        return discover_jobs()[job](spark, str(tmp_path), out.folder)

    data = awkward_data.make_tables()
    write_table(tmp_path, "flights", data["flights"])
    write_table(tmp_path, "flight_updates", data["flight_updates"][:400])
    assert_matches_sql(run_job(), job, tmp_path)

    write_table(tmp_path, "flight_updates", data["flight_updates"][400:])
    with stops_at_write_to(table, stop_after_write):
        run_job()
    assert_matches_sql(run_job(), job, tmp_path)

    assert_matches_sql(run_job(), job, tmp_path)
    output_table = out.table(table)
    assert output_table.added(output_table.next_version() - 1).isEmpty()
