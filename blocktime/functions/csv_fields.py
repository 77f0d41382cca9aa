"""Expressions for splitting CSV lines into fields and casting fields to their declared types.

Spark's CSV reader maps fields by position, pads short lines and silently closes unterminated
quotes. Input files differ in layout and malformed lines must be quarantined, so lines are split
here instead. The functions accept a column name or any other SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The regex that a field must match for each type.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|NaN",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# One bit flag per type, ordered from narrowest to widest.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'\G((?:[^,"]++|"[^"]*+")*+),'
_VALID_QUOTING_PATTERN = r'\A(?:(?:(?:"[^"]*+")++|(?!")(?:[^,"]++|"[^"]*+")*+),)++\z'


def split_fields(line: str) -> Column:
    """Split a CSV line into an array of unquoted fields.

    Returns null if a quote is unterminated or a field has characters after its closing quote.
    """
    raw_fields = f"regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}')"
    unescaped = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""IF(startswith(field, '"') AND endswith(field, '"'), {unescaped}, field)"""
    )
    return expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} || ',' RLIKE r'{_VALID_QUOTING_PATTERN}'
                 THEN transform({raw_fields}, field -> {unquoted})
            END""")


def _matches_type_sql(field: str, type_name: str) -> str:
    return rf"{field} RLIKE r'\A(?:{TYPE_PATTERNS[type_name]})\z'"


def _try_cast_sql(field: str, type_name: str) -> str:
    """Build SQL to cast a well-formed field; null if out of range, including infinite doubles."""
    value = f"try_cast({field} AS {type_name})"
    return (
        f"IF(abs({value}) = double('inf'), NULL, {value})"
        if type_name == "double"
        else value
    )


def cast_field(field: str, type_name: str) -> Column:
    """Cast a field to the given type; null if it is empty or invalid for that type."""
    if type_name == "string":
        return expr(f"IF({field} = '', NULL, {field})")
    return expr(
        f"IF({_matches_type_sql(field, type_name)}, {_try_cast_sql(field, type_name)}, NULL)"
    )


def compatible_type_mask(field: str) -> Column:
    """Return the ``TYPE_BITS`` bitmask of all types the field can be cast to; null if empty."""

    def bit_if_in_range(type_name: str) -> str:
        return (
            f"IF({_try_cast_sql(field, type_name)} IS NULL, 0, {TYPE_BITS[type_name]})"
        )

    return expr(f"""CASE WHEN {field} = '' THEN NULL
                 WHEN {_matches_type_sql(field, "bigint")}
                 THEN {bit_if_in_range("int")} + {bit_if_in_range("bigint")}
                      + {bit_if_in_range("double")}
                 WHEN {_matches_type_sql(field, "double")} THEN {bit_if_in_range("double")}
                 WHEN {_matches_type_sql(field, "date")} THEN {bit_if_in_range("date")}
                 ELSE 0
            END""")


def narrowest_type(type_mask: str) -> Column:
    """Return the narrowest type name in a ``TYPE_BITS`` bitmask, or ``string`` if no bit is set."""
    cases = [
        f"WHEN {type_mask} & {bit} > 0 THEN '{name}'" for name, bit in TYPE_BITS.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 'string' END")
