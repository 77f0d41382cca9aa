"""Explicit schemas for the input tables, which avoid an extra scan for schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Carrier-reported flight fields. Times are local hhmm, durations in minutes, distances in miles.
RECORD_TYPES: dict[str, DataType] = {
    "fl_date": DateType(),
    "airline": StringType(),
    "fl_number": LongType(),
    "origin": StringType(),
    "dest": StringType(),
    "crs_dep_time": IntegerType(),
    "dep_time": DoubleType(),
    "dep_delay": DoubleType(),
    "crs_arr_time": IntegerType(),
    "arr_delay": DoubleType(),
    "cancelled": DoubleType(),
    "diverted": DoubleType(),
    "crs_elapsed_time": DoubleType(),
    "distance": DoubleType(),
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

# Known only after the flight, and therefore absent from a timetable.
OUTCOME_COLUMNS = ("dep_time", "dep_delay", "arr_delay", "cancelled", "diverted")

FLIGHTS = _struct(flight_id=LongType(), **RECORD_TYPES)

CSV_LINES = _struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

# One row per CSV line after the header, with its typed record or the reason it was not loaded.
PARSED_LINES = _struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    reason=StringType(),
    line_text=StringType(),
    **RECORD_TYPES,
    status=StringType(),
)

UPDATES = _struct(
    update_id=LongType(),
    flight_id=LongType(),
    issued_at=TimestampNTZType(),
    **RECORD_TYPES,
)

TIMETABLE = _struct(
    schedule_id=LongType(),
    **{
        name: data_type
        for name, data_type in RECORD_TYPES.items()
        if name not in OUTCOME_COLUMNS
    },
)

PREDICTIONS = _struct(
    prediction_id=LongType(),
    model_name=StringType(),
    flight_id=LongType(),
    scored_at=TimestampNTZType(),
    arr_delay=DoubleType(),
    margin=DoubleType(),
    probability=ArrayType(DoubleType()),
    prediction=DoubleType(),
)

TABLES = {
    "flights": FLIGHTS,
    "flight_csv_lines": CSV_LINES,
    "parsed_lines": PARSED_LINES,
    "flight_updates": UPDATES,
    "upcoming_flights": TIMETABLE,
    "model_predictions": PREDICTIONS,
}
