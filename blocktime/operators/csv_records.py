"""Parse numbered CSV lines into typed flight records, file audits and inferred schemas.

Each line is joined to its file's header and then parsed independently. No step needs a whole file
in one partition, so heavily skewed file sizes are supported.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bit_and,
    col,
    expr,
    inline,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import DataType

from blocktime.functions import csv_batches, csv_fields
from blocktime.functions.counts import count_where
from blocktime.operators.joins import LookupTable
from blocktime.schema import RECORD_COLUMNS, RECORD_TYPES
from blocktime.session import materialize
from blocktime.sources.literals import create_literal_df

LOADED = "loaded"
SKIPPED = "skipped"
MALFORMED = "malformed"

_EXPECTED_COLUMNS_SQL = f"array{RECORD_COLUMNS}"


class CsvFiles(NamedTuple):
    """Numbered CSV ``lines``, each file's ``header`` line, and the files that were not read."""

    lines: DataFrame
    headers: DataFrame
    hidden_files: Sequence[str] = ()

    @classmethod
    def of(cls, lines: DataFrame) -> Self:
        first_lines = lines.filter("line_no = 1").groupBy("file_name")
        return cls(
            lines, first_lines.agg(min_by("line_text", "line_id").alias("header"))
        )


def _parse_headers(
    csv_files: CsvFiles, types: Mapping[str, DataType] = RECORD_TYPES
) -> LookupTable:
    """Build a per-file lookup of ``header`` text, field ``names`` and record column ``positions``."""
    expected_columns = f"array{tuple(types)}"
    positions = f"transform({expected_columns}, name -> int(array_position(lower_names, name)) - 1)"
    headers = (
        csv_files.headers.withColumn("names", csv_fields.split_fields("header"))
        .withColumn("lower_names", expr("transform(names, name -> lower(name))"))
        .withColumns({"field_count": array_size("names"), "positions": expr(positions)})
        .withColumn(
            "layout", csv_batches.encode_header_layout("field_count", "positions")
        )
    )
    return LookupTable.measure(materialize(headers), ["file_name"])


def _get_data_lines(lines: DataFrame, headers: LookupTable) -> DataFrame:
    """Return the data lines with their header metadata and an ``is_skipped`` flag."""
    data_lines = headers.attach(lines.filter("line_no <> 1"))
    return data_lines.selectExpr(
        "*", "line_text = '' OR line_text <=> header AS is_skipped"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields.split_fields("line_text"))


def _with_structure_error(data_lines: DataFrame) -> DataFrame:
    return data_lines.selectExpr(
        "*",
        """CASE WHEN field_count IS NULL THEN 'no header'
                WHEN fields IS NULL
                THEN IF(regexp_count(line_text, '"') % 2 = 1, 'open quote', 'text after a quote')
                WHEN array_size(fields) <> field_count THEN 'wrong field count'
           END AS shape_fault""",
    )


def _split(lines: DataFrame, headers: LookupTable) -> DataFrame:
    """Return the data lines with ``fields``, ``is_skipped`` and ``shape_fault`` columns.

    Splitting before the join keeps the generated code small enough to compile.
    """
    return _with_structure_error(_get_data_lines(_with_fields(lines), headers))


def _parse_fields(
    split_lines: DataFrame,
    types: Mapping[str, DataType] = RECORD_TYPES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    raw_cols, typed_cols, error_cases = {}, {}, []
    for index, (name, dtype) in enumerate(types.items()):
        raw_cols[f"{name}_text"] = expr(f"get(fields, positions[{index}])")
        typed_cols[name] = csv_fields.cast_field(f"{name}_text", dtype.simpleString())
        error_cases.append(
            f"WHEN {name} IS NULL AND {name}_text <> '' THEN 'bad value in {name}'"
        )
    reason = expr(
        f"IF(is_skipped, NULL, coalesce(shape_fault, CASE {' '.join(error_cases)} END))"
    )
    status = expr(
        f"IF(is_skipped, '{SKIPPED}', IF(reason IS NULL, '{LOADED}', '{MALFORMED}'))"
    )
    return (
        split_lines.withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .withColumns(
            {"status": status, "line_text": expr("nvl2(reason, line_text, NULL)")}
        )
        .select(
            "line_id",
            "file_name",
            "line_no",
            "reason",
            "line_text",
            *types,
            "status",
            *extra_cols,
        )
    )


def parse_lines(csv_files: CsvFiles) -> DataFrame:
    """Parse every data line against the declared flight schema.

    Column names are matched case-insensitively; unknown columns are dropped and missing ones are
    null. ``status`` is loaded, skipped (an empty line or repeated header) or malformed. Malformed
    lines keep their raw text and get a ``reason``. Cache or write the result before filtering it,
    or the parsing is repeated inside the filter.
    """
    return _parse_fields(_split(csv_files.lines, _parse_headers(csv_files)))


def read_records(
    csv_files: CsvFiles, types: Mapping[str, DataType] = RECORD_TYPES
) -> DataFrame:
    """Return ``line_id`` and the typed values of each valid line, parsed on read.

    Regular lines take the batched fast path; the rest fall back to field-by-field parsing. Records
    are emitted by a generator expression, which prevents predicate pushdown into the parsing.
    """
    fast_parsed = csv_batches.parse_line_fast(
        "line_text", "IF(is_skipped, NULL, layout)", types
    )
    data_lines = _get_data_lines(
        csv_files.lines, _parse_headers(csv_files, types)
    ).withColumn("ordinary", fast_parsed)
    fallback_lines = data_lines.withColumn(
        "line_text", expr("IF(ordinary IS NULL, line_text, NULL)")
    )
    fast_record = struct(
        "line_id", *[col("ordinary")[name].alias(name) for name in types]
    )
    record = when(col("ordinary").isNotNull(), array(fast_record))
    record = record.when(col("status") == LOADED, array(struct("line_id", *types)))
    split_lines = _with_structure_error(_with_fields(fallback_lines))
    return _parse_fields(split_lines, types, ["ordinary"]).select(inline(record))


def filter_loaded(parsed: DataFrame) -> DataFrame:
    """Return the lines that were successfully parsed into typed records."""
    return parsed.filter(col("status") == LOADED)


def to_raw_flights(parsed: DataFrame) -> DataFrame:
    """Convert the loaded records to a raw flight table, using ``line_id`` as ``flight_id``."""
    return filter_loaded(parsed).selectExpr("line_id AS flight_id", *RECORD_COLUMNS)


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location and rejection reason."""
    return parsed.filter(col("status") == MALFORMED).select(
        "line_id", "file_name", "line_no", "reason", "line_text"
    )


def audit_files(csv_files: CsvFiles) -> DataFrame:
    """Report each file's line counts by status and how its header differs from the flight schema.

    Hidden files are reported with zero lines and all columns missing.
    """
    lines = csv_files.lines
    headers = _parse_headers(csv_files)
    statuses = [SKIPPED, MALFORMED, LOADED]
    counts = (
        _parse_fields(_split(lines, headers))
        .groupBy("file_name")
        .pivot("status", statuses)
        .count()
    )
    if csv_files.hidden_files:
        hidden_files = create_literal_df(
            lines.sparkSession, zip(csv_files.hidden_files), "file_name string"
        )
        counts = counts.unionByName(hidden_files, allowMissingColumns=True)
    actual_columns = "coalesce(lower_names, array())"
    return (
        counts.join(headers.entries, "file_name", "full")
        .fillna(0, statuses)
        .selectExpr(
            "file_name",
            f"{SKIPPED} + {MALFORMED} + {LOADED} AS data_lines",
            f"{SKIPPED} AS skipped_lines",
            f"{MALFORMED} AS malformed_lines",
            f"{LOADED} AS loaded_records",
            f"sort_array(array_except({_EXPECTED_COLUMNS_SQL}, {actual_columns})) AS missing_columns",
            f"sort_array(array_except({actual_columns}, {_EXPECTED_COLUMNS_SQL})) AS extra_columns",
        )
    )


def infer_schemas(csv_files: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column."""
    lines = csv_files.lines
    headers = _parse_headers(csv_files)
    # Null out the fields of excluded lines, because a filter would split every line a second time.
    valid_fields = expr("IF(is_skipped OR shape_fault IS NOT NULL, NULL, fields)")
    column_stats = (
        _split(lines, headers)
        .select("file_name", posexplode_outer(valid_fields).alias("position", "text"))
        .groupBy(
            "file_name",
            "position",
            csv_fields.compatible_type_mask("text").alias("types"),
        )
        .count()
        .groupBy("file_name", "position")
        .agg(
            bit_and("types").alias("common_types"),
            count_where("types IS NOT NULL", "count").alias("filled_values"),
            count_where("types IS NULL", "count").alias("empty_values"),
        )
    )
    header_columns = headers.entries.select(
        "file_name", posexplode("names").alias("position", "column_name")
    )
    return (
        header_columns.join(column_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            expr("position + 1 AS column_no"),
            "column_name",
            csv_fields.narrowest_type("common_types").alias("inferred_type"),
            "filled_values",
            "empty_values",
        )
        .fillna(0)
    )
