"""Export flights as monthly CSV files that round-trip losslessly through ``csv_records``."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, expr, lit, substring

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Predicates matching unexportable values by data type, written to allow Parquet pushdown.
UNEXPORTABLE_PREDICATES = {
    "string": r"contains({0}, '\r') OR contains({0}, '\n')",
    "double": "{} IN (double('inf'), double('-inf'))",
    "date": "{} NOT BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'",
}


def _unexportable_predicates(flights: DataFrame) -> dict[str, str]:
    return {
        name: UNEXPORTABLE_PREDICATES[dtype].format(name)
        for name, dtype in flights.dtypes
        if dtype in UNEXPORTABLE_PREDICATES
    }


def unfit_column(flights: DataFrame) -> Column:
    """Return the name of each row's first unexportable column, or null if there is none."""
    cases = [
        f"WHEN {predicate} THEN '{name}'"
        for name, predicate in _unexportable_predicates(flights).items()
    ]
    return expr(f"CASE {' '.join(cases)} END")


def find_unexportable_rows(flights: DataFrame) -> DataFrame:
    """Return the unexportable rows, with the first offending column in ``unfit_column``.

    The filter is pushed down to the scan, which skips row groups whose dictionaries have no match.
    """
    unexportable = flights.filter(
        " OR ".join(_unexportable_predicates(flights).values())
    )
    return unexportable.withColumn("unfit_column", unfit_column(flights))


def write_monthly_files(flights: DataFrame, folder: str, counts: Observation) -> None:
    """Write CSV partitioned by month of ``fl_date``. Large partitions span several files.

    Unexportable rows are skipped. ``counts`` collects the ``written`` and ``set_aside`` row counts.
    """
    month = coalesce(substring(col("fl_date").cast("string"), 1, 7), lit("undated"))
    by_month = flights.withColumn("month", month).hint("rebalance", "month")
    # Observe after the shuffle; before it, a task retried after executor loss would double-count.
    observed = by_month.withColumn("fits", unfit_column(flights).isNull()).observe(
        counts,
        expr("count_if(fits) AS written"),
        expr("count_if(NOT fits) AS set_aside"),
    )
    exportable = observed.filter("fits").drop("fits")
    exportable.write.options(**WRITE_OPTIONS).partitionBy("month").csv(folder)
