"""Detect and redact PII and the terms that could disclose it, without Python UDFs.

Protected entities are detected with regular expressions. Each word in the matching documents is
scored following Sanchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). With probabilities estimated from document frequencies, an entity has
information content log(1 / p(entity)), of which a term discloses the pointwise mutual information
log(p(entity, term) / (p(entity) p(term))). Every occurrence in the document of a term that meets
the disclosure threshold is generalised to its prefix, or removed if the prefix also meets it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    expr,
    flatten,
    format_string,
    greatest,
    inline,
    lead,
    length,
    lit,
    log,
    lower,
    nvl2,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from blocktime.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    settle,
    unnest_columns,
    sanitize_text,
    nest_columns,
)
from blocktime.operators.joins import BYTES_PER_FIELD


class EntityType(NamedTuple):
    """Detection rule for one type of protected entity."""

    name: str
    # Java regex whose leftmost non-overlapping matches are the candidates.
    pattern: str
    # SQL predicate on a candidate's ``value`` and ``digits``. Candidates that fail are dropped.
    check: str = "true"
    # Character class body used as a prefilter. Every match must contain one of these characters.
    clue: str = r"\s\S"


LUHN_SUM_SQL = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(
    if(place % 2 = 1, substring(digits, -place, 1),
       translate(substring(digits, -place, 1), '0123456789', '0246813579'))))"""
IS_CARD_SQL = f"if(length(digits) BETWEEN 14 AND 19, {LUHN_SUM_SQL} % 10 = 0, false)"

# The lookbehinds and possessive quantifiers do not change the matches. They keep matching linear
# and avoid deep recursion on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> ifnull(try_cast(part AS int), 256) <= 255)",
        clue="0-9",
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", IS_CARD_SQL, clue="0-9"),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 10 AND 15",
        clue="0-9",
    ),
)
# The patterns above merge a card or phone number with an adjacent number into one match, which
# fails validation. These fallback patterns stop at the end of the card or phone number.
ADJACENT_NUMBER_TYPES = (
    EntityType("number", r"(?<![0-9])[0-9]{14,19}+(?![0-9])", IS_CARD_SQL, clue="0-9"),
    EntityType(
        "number",
        r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])",
        IS_CARD_SQL,
        clue="0-9",
    ),
    EntityType("number", r"\+[0-9](?:[ ().-]{0,2}+[0-9]){9,14}?(?![0-9])", clue="0-9"),
)

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
# A generalised term keeps this many leading characters, followed by an asterisk.
STEM_LENGTH = 3
# Values of ``kind`` for spans that cover a disclosing term.
GENERALISED, REMOVED = "generalised", "removed"

# Size budget for broadcasting the counts of the most common term forms.
COMMON_FORM_BYTES = 8 * 2**20
# Maximum number of hashes in a document's prefilter, which bounds the lookup cost per word.
SIEVE_SIZE = 2**14
# Word offsets are computed relative to passages of roughly this many characters.
PASSAGE_LENGTH = 1000


def _split_passages(text: str) -> Column:
    """Split text into short passages without breaking words."""
    pattern = f"(?s).{{1,{PASSAGE_LENGTH}}}+[{TERM_CHARACTERS}]*+"
    return regexp_extract_all(text, lit(pattern), 0)


def _steps(text: str) -> Column:
    """Split text after each word, dropping anything after the last word."""
    return regexp_extract_all(
        text, lit(f"\\G[^{TERM_CHARACTERS}]*+[{TERM_CHARACTERS}]++"), 0
    )


def _trailing_word(step: str) -> Column:
    """Extract the word from a ``_steps`` segment by stripping its leading separators."""
    return regexp_replace(step, f"^[^{TERM_CHARACTERS}]+", "")


def _stem(term: Column) -> Column:
    """Return the generalised form of a term, or null if the term is too short."""
    return when(
        length(term) > STEM_LENGTH, concat(term.substr(1, STEM_LENGTH), lit("*"))
    )


def _extract_term_forms(text: str) -> Column:
    """Extract the distinct terms in a text along with their generalised forms."""
    words = array_distinct(regexp_extract_all(text, lit(f"[{TERM_CHARACTERS}]++"), 0))
    term_stem_pairs = transform(
        transform(words, lower), lambda term: array(term, _stem(term))
    )
    return array_distinct(flatten(term_stem_pairs))


def _filter_common_forms(form_counts: DataFrame) -> DataFrame:
    """Keep forms whose share of the total count is at least their share of ``COMMON_FORM_BYTES``.

    The result fits within that budget regardless of corpus or vocabulary size.
    """
    total_count = form_counts.agg(zeroifnull(F.sum("with_form"))).first()[0]
    row_bytes = octet_length("form") + 2 * BYTES_PER_FIELD
    return form_counts.filter(
        col("with_form") >= row_bytes / COMMON_FORM_BYTES * total_count
    )


def _count_docs_per_entity(mentions: DataFrame) -> DataFrame:
    """Return each document's distinct entities with their document frequency, ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are
    merged into one ``entity``. This avoids joining every address in a long list to every word.
    """
    doc_entities = settle(mentions.select("doc_id", "digest", "entity").distinct())
    entity_stats = doc_entities.groupBy("entity").agg(
        bit_xor(xxhash64("doc_id")).alias("documents"), count("*").alias("with_entity")
    )
    joined = doc_entities.join(settle(entity_stats), "entity")
    return joined.selectExpr(
        "doc_id", "digest", "documents AS entity", "with_entity"
    ).distinct()


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return every matching ``word`` and its offsets for each ``doc_id`` and ``term``.

    A per-document prefilter of term hashes drops most non-matching words before the shuffle.
    Only passages are sorted, and offsets are computed only for words that pass the prefilter.
    """
    term_hash = pmod(F.hash("term"), SIEVE_SIZE)
    hash_filters = terms.groupBy("doc_id").agg(collect_set(term_hash).alias("sieve"))
    passage_end = F.sum(length("col")).over(Window.partitionBy("doc_id").orderBy("pos"))
    offset = passage_end.cast("int") - length("col")
    return (
        texts.repartition("doc_id")
        .select("doc_id", posexplode(_split_passages("text")))
        .select("doc_id", "col", offset.alias("offset"))
        .join(hash_filters, "doc_id")
        .select("doc_id", "sieve", "offset", _steps("col").alias("steps"))
        .select("*", posexplode_outer("steps"))
        .withColumn("word", _trailing_word("col"))
        .withColumn("term", lower("word"))
        .filter(array_contains("sieve", term_hash))
        .withColumn(
            "end", expr("offset + length(array_join(slice(steps, 1, pos + 1), ''))")
        )
        .selectExpr("doc_id", "term", "word", "end - length(word) AS start", "end")
        .join(terms, ["doc_id", "term"])
    )


def _drop_covered_spans(spans: DataFrame, min_rank: int) -> DataFrame:
    """Add ``reach`` (max end of preceding spans) and drop covered spans ranked >= ``min_rank``."""
    window = Window.partitionBy("doc_id").orderBy("start", "rank")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans_with_reach = spans.withColumn("reach", zeroifnull(max_prev_end))
    return spans_with_reach.filter(f"rank < {min_rank} OR end > reach")


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in a text. Fixed-width UTF-32 allows slicing without a linear scan."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_slice = utf32_bytes.substr(
                4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            # Prepend a byte order mark so the decoder does not strip a leading U+FEFF in the text.
            return decode(concat(unhex(lit("0000FEFF")), byte_slice), "UTF-32")

        parts = transform(
            spans,
            lambda span: concat(
                decode_slice(span["reach"], span["start"]), span["replacement"]
            ),
        )
        suffix = decode_slice(array_max(spans["end"]), length(text))
        return concat(array_join(parts, ""), suffix)

    return transform(array(encode(text, "UTF-32")), apply_replacements)[0]


@dataclass(frozen=True)
class Sanitiser:
    """Detects and redacts entities of the given ``kinds`` and the terms that disclose them.

    A term and an entity co-occur if they appear anywhere in the same document. If the term
    discloses at least the fraction ``max_disclosure`` of the entity's information content, and
    they co-occur in at least ``min_texts`` distinct texts, the term is redacted throughout every
    document containing both. Documents without entities are never changed. Matches of
    ``fallbacks`` also count as entities unless another entity covers them.

    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, and duplicate ids
    resolve to the greatest text. Other columns are ignored; empty input produces an empty result.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    max_disclosure: float = 0.9
    min_texts: int = 1
    fallbacks: Sequence[EntityType] = ADJACENT_NUMBER_TYPES

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``spans``, sorted by start offset and then by ``kinds`` order.

        Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
        ``replacement``, and ``reach``, the maximum end offset of the preceding spans.
        """
        texts = select_id_and_text(deduplicate_by_id(docs))
        doc_spans = texts.select("doc_id").join(self._spans(texts), "doc_id", "left")
        return doc_spans.withColumn("spans", coalesce("spans", array()))

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Redact every detected span in each document's ``text``. Null text stays null."""
        docs = deduplicate_by_id(docs)
        joined = nest_columns(docs).join(
            self._spans(select_id_and_text(docs)), "doc_id", "left"
        )
        redacted_text = _replace_spans(sanitize_text("row.text"), col("spans"))
        return unnest_columns(joined, text=nvl2("spans", redacted_text, "row.text"))

    def _with_clues(self, texts: DataFrame) -> DataFrame:
        """Prefilter to the texts that could contain an entity."""
        prefilter_chars = "".join(
            sorted({entity_type.clue for entity_type in (*self.kinds, *self.fallbacks)})
        )
        return texts.filter(col("text").rlike(f"[{prefilter_chars}]"))

    def _mentions(self, texts: DataFrame) -> DataFrame:
        """Return each entity mention with its offsets and the ``digest`` of the document text."""
        entity_types = [*self.kinds, *self.fallbacks]
        match_structs = [
            struct(
                lit(entity_type.name).alias("kind"),
                lit(rank).alias("rank"),
                regexp_extract_all("text", lit(entity_type.pattern), 0).alias(
                    "matches"
                ),
                split("text", entity_type.pattern).alias("gaps"),
            )
            for rank, entity_type in enumerate(entity_types)
        ]
        key_cols = ("doc_id", "digest", "kind", "rank")
        candidates = (
            self._with_clues(texts)
            .withColumn("digest", xxhash64("text"))
            .select("doc_id", "digest", inline(array(*match_structs)))
            .select(*key_cols, posexplode(arrays_zip("matches", "gaps")))
            .filter("col.matches IS NOT NULL")
            .selectExpr(
                *key_cols,
                "pos",
                "col.matches AS value",
                "length(col.gaps) + length(col.matches) AS step",
            )
        )
        end = (
            F.sum("step")
            .over(Window.partitionBy("doc_id", "rank").orderBy("pos"))
            .cast("int")
        )
        when_clauses = " ".join(
            f"WHEN {rank} THEN {entity_type.check}"
            for rank, entity_type in enumerate(entity_types)
        )
        valid_mentions = (
            candidates.repartition("doc_id")
            .withColumns({"end": end, "digits": regexp_replace("value", "[^0-9]", "")})
            .filter(f"CASE rank {when_clauses} END")
            .selectExpr(
                *key_cols,
                "xxhash64(kind, lower(value)) AS entity",
                "end - length(value) AS start",
                "end",
            )
        )
        return _drop_covered_spans(valid_mentions, len(self.kinds)).drop("reach")

    def _discloses(self, cooccurrence_col: str, num_docs: int) -> Column:
        """Return whether a form meets the disclosure threshold, given its co-occurrence count."""
        information_content = log(float(num_docs) / col("with_entity"))
        pmi = information_content + log(col(cooccurrence_col) / col("with_form"))
        above_chance = (
            col(cooccurrence_col) / col("with_form") > col("with_entity") / num_docs
        )
        return above_chance & (pmi >= self.max_disclosure * information_content)

    def _exposed(
        self, texts: DataFrame, doc_entities: DataFrame, num_docs: int
    ) -> DataFrame:
        """Return the texts containing an entity, each with a document frequency ``ceiling``.

        A form above the ceiling is too common to disclose any entity in the text. The bound is
        ``_discloses`` solved for ``with_form``, with a margin for rounding error.
        """
        inverse_doc_freq = float(num_docs) / col("with_entity")
        max_doc_freq = (
            1.001 * col("with_entity") * inverse_doc_freq ** (1 - self.max_disclosure)
        )
        doc_thresholds = doc_entities.groupBy("doc_id").agg(
            F.max(max_doc_freq).alias("ceiling")
        )
        return self._with_clues(texts).join(doc_thresholds, "doc_id")

    def _suspects(
        self,
        texts: DataFrame,
        pii_texts: DataFrame,
        doc_entities: DataFrame,
        num_docs: int,
    ) -> DataFrame:
        """Pair each ``entity`` with every ``form`` in its document rare enough to disclose it.

        Disclosure is highest when a form occurs in every document containing the entity. Forms
        that are safe even then are pruned once their counts are known, without affecting results.
        """
        form = explode(_extract_term_forms("text")).alias("form")
        form_counts = (
            texts.select(form)
            .dropna()
            .groupBy("form")
            .count()
            .toDF("form", "with_form")
        )
        # Many forms occur in only one document, so omit them and default missing counts to 1.
        repeated_forms = settle(form_counts.filter("with_form > 1"))

        def filter_rare_forms(forms: DataFrame, counts: DataFrame) -> DataFrame:
            forms_with_counts = forms.join(counts, "form", "left").fillna(
                {"with_form": 1}
            )
            return forms_with_counts.filter("with_form <= ceiling")

        forms = pii_texts.select("doc_id", "ceiling", form).filter("form IS NOT NULL")
        forms = filter_rare_forms(
            forms, broadcast(_filter_common_forms(repeated_forms))
        ).drop("with_form")
        forms = settle(filter_rare_forms(forms, repeated_forms).drop("ceiling"))
        return forms.join(doc_entities, "doc_id").filter(
            self._discloses("with_entity", num_docs)
        )

    def _disclosing(self, candidates: DataFrame, num_docs: int) -> DataFrame:
        """Return, per ``doc_id``, each ``form`` that discloses one of the document's entities."""
        disclosing_pairs = settle(
            candidates.groupBy("entity", "form", "with_entity", "with_form")
            .agg(count("*").alias("with_both"), count_distinct("digest").alias("texts"))
            .filter(
                (col("texts") >= self.min_texts)
                & self._discloses("with_both", num_docs)
            )
            .select("entity", "form")
        )
        return (
            candidates.join(disclosing_pairs, ["entity", "form"], "semi")
            .select("doc_id", "form")
            .distinct()
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the ``spans`` to redact per document, omitting documents that have none."""
        mentions = settle(self._mentions(texts))
        doc_entities = settle(_count_docs_per_entity(mentions))
        num_docs = texts.count()
        pii_texts = settle(self._exposed(texts, doc_entities, num_docs))
        candidates = settle(self._suspects(texts, pii_texts, doc_entities, num_docs))
        disclosing_forms = settle(self._disclosing(candidates, num_docs))
        unsafe_stems = disclosing_forms.selectExpr(
            "doc_id", "form AS stem", "true AS unsafe"
        )
        term_rank = len(self.kinds) + len(self.fallbacks)
        terms_to_redact = settle(
            disclosing_forms.filter(~col("form").endswith("*"))
            .select(
                "doc_id", col("form").alias("term"), _stem(col("form")).alias("stem")
            )
            .join(unsafe_stems, ["doc_id", "stem"], "left")
            .selectExpr("doc_id", "term", "stem IS NOT NULL AND unsafe IS NULL AS safe")
        )
        term_spans = _find_term_occurrences(pii_texts, terms_to_redact).select(
            "doc_id",
            "start",
            lit(term_rank).alias("rank"),
            "end",
            when(col("safe"), _stem(col("word"))).alias("stem"),
        )
        entity_spans = mentions.select("doc_id", "start", "rank", "end", "kind")
        # The stem of a word that overlaps an entity could leak part of that entity.
        next_start = lead("start").over(
            Window.partitionBy("doc_id").orderBy("start", "rank")
        )
        is_disjoint = (col("reach") <= col("start")) & (
            col("end") <= coalesce(next_start, "end")
        )
        term_kind = nvl2("replacement", lit(GENERALISED), lit(REMOVED))
        spans = (
            _drop_covered_spans(
                entity_spans.unionByName(term_spans, allowMissingColumns=True),
                term_rank,
            )
            .withColumn("replacement", when(is_disjoint, col("stem")))
            .withColumn("kind", coalesce("kind", term_kind))
        )
        replacement = coalesce("replacement", format_string("[%s]", upper("kind")))
        span = struct("kind", "start", "end", replacement.alias("replacement"), "reach")
        sorted_spans = sort_array(
            collect_list(struct("start", "rank", span.alias("span")))
        )
        return settle(spans.groupBy("doc_id").agg(sorted_spans["span"].alias("spans")))
