"""Vectorized fast path for CSV parsing, which is much cheaper than parsing field by field.

A line takes the fast path if it matches a pattern for which Arrow's reader and ``csv_fields``
return the same values. All other lines fall back to ``csv_fields``, which alone determines whether
a line is malformed.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute, csv
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

# Lines with more fields skip the fast path because their regex would be too large to compile.
_MAX_PATTERN_FIELDS = 500

_TEXT_FIELD_PATTERN = r'[^,"\r\n]*|"(?:[^"\r\n]|"")*"'
_NON_LEAP_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
# These patterns only match values that are guaranteed to be in range for their type.
_FAST_PATH_PATTERNS = {
    "string": _TEXT_FIELD_PATTERN,
    "int32": r"-?\d{1,9}",
    "int64": r"-?\d{1,18}",
    "double": r"-?\d{1,20}(?:\.\d{1,20})?(?:E-?\d{1,2})?",
    "date32[day]": rf"[1-9]\d\d\d-(?:{_NON_LEAP_MONTH_DAY_PATTERN})",
}


def _build_line_pattern(
    schema: pa.Schema, field_count: int, positions: Sequence[int]
) -> str:
    patterns = {
        pos: _FAST_PATH_PATTERNS[str(dtype)]
        for pos, dtype in zip(positions, schema.types)
    }
    return (
        r"\A"
        + ",".join(
            f"(?:{patterns.get(pos, _TEXT_FIELD_PATTERN)})?"
            for pos in range(field_count)
        )
        + r"\z"
    )


def _read_csv_lines(
    lines: pa.Array, schema: pa.Schema, field_count: int, positions: Sequence[int]
):
    names = dict(zip(positions, schema.names))
    header = pa.array(
        [",".join(names.get(pos, str(pos)) for pos in range(field_count))]
    )
    all_lines = pa.ListArray.from_arrays(
        [0, len(lines) + 1], pa.concat_arrays([header, lines])
    )
    csv_buffer = compute.binary_join(all_lines, "\n")[0].as_buffer()
    return csv.read_csv(
        pa.BufferReader(csv_buffer),
        csv.ReadOptions(use_threads=False, block_size=len(csv_buffer)),
        convert_options=csv.ConvertOptions(
            column_types=schema,
            include_columns=schema.names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def encode_header_layout(field_count: str, positions: str) -> Column:
    """Encode a header's field count and selected field positions as a space-separated string."""
    layout_sql = f"concat_ws(' ', {field_count}, CAST({positions} AS ARRAY<STRING>))"
    return expr(f"IF({field_count} <= {_MAX_PATTERN_FIELDS}, {layout_sql}, NULL)")


def parse_line_fast(
    line: str, line_layout: str, types: Mapping[str, DataType]
) -> Column:
    """Parse the selected fields into a struct; null if the line cannot take the fast path."""
    record_type = StructType(
        [StructField(name, dtype) for name, dtype in types.items()]
    )
    schema = to_arrow_schema(record_type)

    @arrow_udf(record_type)
    def parse_batch(lines: pa.Array, layouts: pa.Array) -> pa.Array:
        lines, record_indices = lines.cast(pa.string()), np.zeros(len(lines), int)
        records = [pa.nulls(1, pa.struct(schema))]
        for layout in layouts.drop_null().unique():
            field_count, *positions = map(int, layout.as_py().split())
            rows = compute.indices_nonzero(compute.equal(layouts, layout))
            pattern = _build_line_pattern(schema, field_count, positions)
            rows = rows.filter(compute.match_substring_regex(lines.take(rows), pattern))
            if len(rows):
                record_indices[rows.to_numpy()] = sum(map(len, records)) + np.arange(
                    len(rows)
                )
                records += (
                    _read_csv_lines(lines.take(rows), schema, field_count, positions)
                    .to_struct_array()
                    .chunks
                )
        return pa.concat_arrays(records).take(record_indices)

    valid_line = expr(f"IF({line} <> '' AND is_valid_utf8({line}), {line}, NULL)")
    # Mark the UDF nondeterministic so Catalyst does not inline it into every expression using it.
    return parse_batch.asNondeterministic()(valid_line, expr(line_layout))
