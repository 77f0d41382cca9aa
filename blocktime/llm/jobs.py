"""Jobs that apply each corpus operator to a full source table and return a compact result."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    xxhash64,
)

from blocktime.llm.byte_pairs import ByteBPETokenizer
from blocktime.llm.compression import fit_compression_classifier
from blocktime.llm.corpus import read_table, sanitize_text
from blocktime.llm.languages import fit_languages
from blocktime.llm.lattice import load_piece_model
from blocktime.llm.likelihood import QualityRules, log_ratios
from blocktime.llm.near_copies import NearDuplicateDetector
from blocktime.llm.neighbours import build_index
from blocktime.llm.packing import SequencePacker
from blocktime.llm.personal_data import ENTITY_TYPES, Sanitiser
from blocktime.llm.pieces import PieceCodec
from blocktime.llm.repeats import remove_repeats
from blocktime.llm.token_counts import build_length_histogram
from blocktime.operators.joins import build_key_filter


def get_reference_sql(name: str) -> str:
    """Load a DuckDB query over ``documents`` that serves as a reference implementation."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag the documents in the given fold. A document with a null id is in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that share at least 80% of their bigrams, keeping the first per group."""
    return NearDuplicateDetector(shingle_words=2).groups(
        read_table(spark, source, "documents")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and list each document's PII spans, also listing words that would leak the PII."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    entity_names = [entity_type.name for entity_type in ENTITY_TYPES]
    detections = Sanitiser().find(read_table(spark, source, "documents"))
    return detections.select(
        "doc_id",
        *[
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in entity_names
        ],
        sha2(format_spans(filter_spans(*entity_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, with a quarter of them held out from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_languages(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", held_out, prediction.alias("guess")).select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def compression_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, with a third of the labels held out from training."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    held_out = _in_fold(1, 3)
    classifier = fit_compression_classifier(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out, classifier.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Assess documents by count heuristics and similarity to those labelled high quality."""
    docs = read_table(spark, source, "documents")
    filter_trusted = build_key_filter(
        read_table(spark, source, "labels").filter("quality = 1"), ["doc_id"]
    )
    rules = QualityRules(log_ratios(filter_trusted(docs), docs))
    return docs.select("doc_id", rules.assess("text").alias("result")).select(
        "doc_id", "result.*"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and hash the remaining words."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    single_spaced = trim(
        regexp_replace(sanitize_text(), r"[\t-\r][ \t-\r]*+| [ \t-\r]++", " ")
    )
    return remove_repeats(docs, min_words=13, anchor_words=6).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def token_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count documents by token length, with the corpus total under each context limit."""
    return build_length_histogram(
        read_table(spark, source, "documents"), ByteBPETokenizer.load()
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and checksum each chunk's token ids."""
    chunks = SequencePacker(ByteBPETokenizer.load()).pack(
        read_table(spark, source, "documents")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def sentencepiece_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode every document with SentencePiece, and check that its ids decode to its text."""
    codec = PieceCodec(load_piece_model())
    return codec.encode(read_table(spark, source, "documents")).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "n_chunks",
        (xxhash64(codec.decode("ids")) == col("checksum")).alias("round_trip"),
    )


JOBS = (
    near_duplicates,
    personal_data_spans,
    document_languages,
    compression_quality,
    quality_rules,
    repeated_passages,
    nearest_neighbours,
    token_length_histogram,
    packed_sequences,
    sentencepiece_round_trip,
)
