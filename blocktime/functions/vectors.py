"""Conversions between Spark ML vector and attribute types and plain SQL columns."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    size,
    transform,
    unwrap_udt,
    when,
)


def as_categorical(index: Column, name: str, num_categories: int) -> Column:
    """Alias an index column and attach Spark ML metadata that marks it as nominal.

    The index is cast to double because ``VectorAssembler`` drops the metadata for any other type.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_categories}}
    return index.cast("double").alias(name, metadata=metadata)


def positive_class_score(vector: Column) -> Column:
    """Extract the positive (delayed) class score from a binary classifier's output vector."""
    return vector_to_array(vector)[1]


def non_zero_entries(vector: str) -> list[Column]:
    """Extract ``vector_size``, ``slots`` and ``slot_values`` without densifying the vector."""
    unwrapped = unwrap_udt(vector)
    values = unwrapped["values"]
    is_sparse = unwrapped["indices"].isNotNull()
    dense_indices = array_compact(
        transform(values, lambda value, i: when(value != 0, i))
    )
    dense_values = F.filter(values, lambda value: value != 0)
    return [
        coalesce(unwrapped["size"], size(values)).alias("vector_size"),
        when(is_sparse, unwrapped["indices"]).otherwise(dense_indices).alias("slots"),
        when(is_sparse, values).otherwise(dense_values).alias("slot_values"),
    ]
