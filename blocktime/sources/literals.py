"""Build small DataFrames from in-memory values."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blocktime import schema

# Five sample flights for trying out a job before any data has been loaded.
DEMO_SCHEMA = (
    "airline string, origin string, dest string, crs_dep_time int, crs_arr_time int, "
    "crs_elapsed_time double, distance double, arr_delay double"
)
DEMO_FLIGHTS = (
    ("AA", "JFK", "LAX", 1200, 1600, 300.0, 2500.0, 5.0),
    ("DL", "SFO", "ORD", 1400, 2000, 240.0, 1800.0, 25.0),
    ("UA", "LGA", "MIA", 900, 1200, 180.0, 1100.0, 0.0),
    ("AA", "JFK", "LHR", 1800, 600, 420.0, 3500.0, 100.0),
    ("DL", "ATL", "JFK", 1000, 1230, 150.0, 760.0, -5.0),
)
DEMO_DATE = date(2023, 1, 1)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], row_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    struct = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(
    df: DataFrame, target_schema: StructType = schema.FLIGHTS
) -> DataFrame:
    """Cast to a schema, matching names case-insensitively and filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        *[
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def demo_flights(spark: SparkSession, repeats: int = 100) -> DataFrame:
    """Build a raw flights DataFrame containing each sample flight ``repeats`` times."""
    rows = [
        (flight_id, DEMO_DATE, 0.0, 0.0, *flight)
        for flight_id, flight in enumerate(DEMO_FLIGHTS * repeats, start=1)
    ]
    row_schema = f"flight_id bigint, fl_date date, cancelled double, diverted double, {DEMO_SCHEMA}"
    return conform_to_schema(create_literal_df(spark, rows, row_schema))
