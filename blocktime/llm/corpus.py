"""Corpus table readers and transformations shared by the operators."""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    length,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    substring,
    xxhash64,
)

from blocktime.session import materialize, with_default

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the user has configured a size.

    The JVM and the Python worker each hold several off-heap copies of a batch. Spark reads the
    setting only at execution time, so it is left in place for the rest of the session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SMALL_BATCH_BYTES)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` and enable small Arrow batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from ``$TOKENIZER_DIR``, to ship with the tasks."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to where {default_name} is."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``order_col`` value for each key.

    The duplicate check reads only the key column, so full rows are shuffled only if needed.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    max_row = max_by(struct("*"), struct(order_col)).alias("row")
    return rows.groupBy(key).agg(max_row).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def nest_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns to avoid name collisions in joins."""
    return docs.select("doc_id", struct("*").alias("row"))


def unnest_columns(rows: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, replacing its ``text`` field."""
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and clean up the resulting shuffle files.

    A materialized table enters a join as a plain shuffle, so adaptive query execution can split
    skewed partitions. Operators therefore materialize per-key aggregates before joining them back.
    """
    spark = rows.sparkSession
    with (
        with_default(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        with_default(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"),
    ):
        # The cleanup setting is read at DataFrame creation, so create a new one with select("*").
        return materialize(rows.select("*"))


class LabelSample(NamedTuple):
    """Distinct text excerpts sampled for one label, and the label's total document count."""

    excerpts: list[str]
    population: int


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> dict[str | int, LabelSample]:
    """Collect up to ``max_docs`` excerpts of up to ``max_chars``, stratified evenly by label.

    ``labels`` has a ``doc_id`` and a label column. Rows with nulls or empty text are excluded.
    Only the sampled ids are broadcast for the join. Ids and excerpt offsets are chosen by hash,
    so the sample does not depend on the physical layout of the tables.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    label_counts = dict(sorted(labels.groupBy("label").count().take(max_docs + 1)))
    if len(label_counts) > max_docs:
        raise ValueError(
            f"The label has more values than a sample of {max_docs} can hold."
        )
    if not label_counts:
        return {}
    count_map = create_map(
        *[lit(item) for pair in label_counts.items() for item in pair]
    )
    rank = pmod(xxhash64("doc_id"), 2**53) / 2**53 * count_map[col("label")]
    ranked = labels.withColumn("rank", rank).filter(
        col("rank") < max_docs / len(label_counts)
    )
    offset = pmod(xxhash64("rank"), greatest(length("text") - max_chars + 1, lit(1)))
    sampled = (
        select_id_and_text(docs)
        .join(broadcast(ranked.orderBy("rank", "label").limit(max_docs)), "doc_id")
        .filter("text != ''")
        .groupBy("label", substring("text", offset + 1, max_chars).alias("excerpt"))
        .agg(F.min("rank").alias("rank"))
    )
    samples = {label: LabelSample([], count) for label, count in label_counts.items()}
    for row in sampled.orderBy("rank", "label", "excerpt").take(max_docs):
        samples[row.label].excerpts.append(row.excerpt)
    return {label: sample for label, sample in samples.items() if sample.excerpts}
