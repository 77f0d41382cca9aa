"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from blocktime.llm.byte_pairs import ByteBPETokenizer
from blocktime.llm.corpus import read_table, unnest_columns, use_small_batches
from blocktime.llm.languages import fit_languages
from blocktime.llm.near_copies import NearDuplicateDetector
from blocktime.llm.packing import SequencePacker
from blocktime.llm.personal_data import Sanitiser
from blocktime.llm.repeats import remove_repeats
from blocktime.session import new_scratch_path

# Keep a document if one known language accounts for more than this fraction of its words.
MIN_LANGUAGE_SHARE = 0.65
# Passages of at least this many words are kept only in the first document that contains them.
MIN_REPEAT_WORDS = 50


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no clearly dominant known language.

    Null texts, empty texts and ties are dropped. The model is trained on the input's ``lang``
    column; rows with a null ``lang`` are scored like any other. Duplicate rows get the same result.
    """
    use_small_batches(spark)
    return docs.filter(
        fit_languages(docs).identify("text")["score"] > MIN_LANGUAGE_SHARE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicates that share 80% of their five-word shingles.

    Null and empty texts never count as duplicates and are kept. This and later stages drop rows
    with a null ``doc_id`` and deduplicate on ``doc_id``, keeping the row whose text sorts last.
    """
    use_small_batches(spark)
    return NearDuplicateDetector().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    Null and empty texts are unchanged. Among identical texts, the smallest id counts as earliest.
    """
    use_small_batches(spark)
    deduped_docs = remove_repeats(docs, MIN_REPEAT_WORDS)
    remaining_docs = deduped_docs.filter("n_removed = 0 OR n_removed < n_words")
    return _refresh_char_count(unnest_columns(remaining_docs, text=col("text")))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII), and generalise or remove words that could reveal it.

    Texts without PII, including null and empty texts, are unchanged.
    """
    return _refresh_char_count(Sanitiser().sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 2048-token sequence.

    A null or empty text encodes to just the end token. Chunks of equal length are ordered by id.
    """
    use_small_batches(spark)
    return SequencePacker(ByteBPETokenizer.load()).pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a source's ``documents``, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
