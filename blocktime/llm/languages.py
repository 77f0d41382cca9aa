"""Word- and document-level language identification with a conditional random field."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from blocktime.llm import arrays
from blocktime.llm.corpus import sample_by_label, sanitize_text
from blocktime.llm.crf import NUM_BUCKETS, WordSequences, LinearChainCRF

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
# Maximum size and minimum word frequency for each language's lexicon of most frequent words.
LEXICON_WORDS, LEXICON_SIGHTINGS = 2000, 3
# Texts are split into sequences of at most this many words for labelling.
SEQUENCE_WORDS = 256
# Training concatenates fragments of up to FRAGMENT_WORDS words, each from a random language.
FRAGMENT_WORDS = 48
FRAGMENTS_PER_STEP = 128
STEPS_PER_LANGUAGE = 30
# Features are computed once per distinct word in a slice, so large slices are more efficient.
SLICE_BYTES = 2 * 2**20


class _NormalizedWords(NamedTuple):
    """The words of a text batch, lowercased and stripped of non-letters, excluding empty ones."""

    distinct: pa.Array
    # Each word's index into ``distinct``, and the word count of each text.
    words: np.ndarray
    counts: np.ndarray
    # The raw whitespace-delimited tokens, and a mask of those that contain letters.
    written: pa.Array
    lettered: np.ndarray


def _normalize_words(texts: pa.Array) -> _NormalizedWords:
    tokens = pc.ascii_split_whitespace(texts)
    raw = tokens.flatten().dictionary_encode()
    letters = pc.utf8_lower(pc.replace_substring_regex(raw.dictionary, r"\PL+", ""))
    normalized = pc.if_else(pc.equal(letters, ""), None, letters).dictionary_encode()
    word_ids = normalized.indices.fill_null(-1).to_numpy()[raw.indices.to_numpy()]
    has_letters = word_ids >= 0
    counts = arrays.row_sums(
        has_letters, arrays.lengths_to_offsets(arrays.list_lengths(tokens))
    )
    return _NormalizedWords(
        normalized.dictionary,
        word_ids[has_letters],
        counts,
        tokens.flatten(),
        has_letters,
    )


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words, each mapped to a 1-based id for the set of languages it is frequent in."""

    words: pa.Array
    listings: np.ndarray

    @classmethod
    def of(cls, samples: Sequence[pa.Array]) -> Self:
        word_langs = defaultdict(tuple)
        for lang_id, words in enumerate(samples):
            for word, count in Counter(words.to_pylist()).most_common(LEXICON_WORDS):
                if count >= LEXICON_SIGHTINGS:
                    word_langs[word] += (lang_id,)
        lang_set_ids = {
            langs: i for i, langs in enumerate(sorted({*word_langs.values()}), 1)
        }
        listings = np.array([*map(lang_set_ids.get, word_langs.values()), 0], np.uint64)
        return cls(pa.array(list(word_langs), pa.string()), listings)

    def chains(
        self, vocab: pa.Array, word_ids: np.ndarray, counts: np.ndarray
    ) -> WordSequences:
        """Split texts of ``counts`` words into sequences with lexicon, n-gram and affix features."""
        lexicon_idx = (
            pc.index_in(vocab.cast(pa.string()), self.words).fill_null(-1).to_numpy()
        )
        features = [(np.arange(len(vocab)), self.listings[lexicon_idx])]
        code_points, offsets = arrays.code_points(vocab)
        lengths = np.diff(offsets)
        char_to_word = arrays.owners(lengths)
        ngrams = np.zeros(len(code_points) + 1, np.uint64)
        for n in range(1, max(*NGRAM_LENGTHS, *AFFIX_LENGTHS) + 1):
            ngrams = ngrams[:-1] * 0x110001 + code_points[n - 1 :]
            if n in NGRAM_LENGTHS:
                within_word = char_to_word[: len(ngrams)] == char_to_word[n - 1 :]
                features.append(
                    (char_to_word[: len(ngrams)][within_word], ngrams[within_word])
                )
            if n in AFFIX_LENGTHS:
                idx = np.flatnonzero(lengths >= n)
                features += [
                    (idx, ngrams[offsets[idx]]),
                    (idx, ngrams[offsets[idx + 1] - n]),
                ]
        buckets = [
            (arrays.mix64(values * len(features) + template) & (NUM_BUCKETS - 1)).view(
                np.int64
            )
            for template, (_, values) in enumerate(features)
        ]
        num_sequences = -(-counts // SEQUENCE_WORDS)
        starts = SEQUENCE_WORDS * arrays.concat_ranges(
            np.zeros_like(num_sequences), num_sequences
        )
        return WordSequences(
            np.concatenate([vocab_idx for vocab_idx, _ in features]),
            np.concatenate(buckets),
            word_ids,
            np.minimum(np.repeat(counts, num_sequences) - starts, SEQUENCE_WORDS),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language tagger whose methods return column expressions for any DataFrame."""

    languages: Sequence[str]
    lexicon: _Lexicon
    field: LinearChainCRF

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the dominant ``lang`` and its expected fraction of words, ``score``.

        Null texts and texts without letters get ``und`` with a score of 0, as does every text if
        the model had no training data. Ties are broken alphabetically.
        """
        udf = arrays.make_text_udf(
            self._identify, "lang string, score double", SLICE_BYTES
        )
        return udf(sanitize_text(text))

    def label_words(self, text: Column | str) -> Column:
        """Return an array of the words containing letters, each with its most likely language."""
        return_type = "array<struct<word: string, lang: string, probability: double>>"
        return arrays.make_text_udf(self._label_words, return_type, SLICE_BYTES)(
            sanitize_text(text)
        )

    def _probabilities(self, normalized: _NormalizedWords) -> np.ndarray:
        """Return per-word probabilities: a row of zeros for ``und``, then one row per language."""
        probabilities = np.zeros((1 + len(self.languages), len(normalized.words)))
        if self.languages and len(normalized.words):
            batch = self.lexicon.chains(
                normalized.distinct, normalized.words, normalized.counts
            )
            probabilities[1:] = self.field.infer(batch)[0]
        return probabilities

    def _likeliest(self, probabilities: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        labels = pa.array([UNDETERMINED, *self.languages])
        # Round off floating-point noise that depends on the other texts in the batch.
        probabilities = probabilities.round(9)
        return labels.take(probabilities.argmax(axis=0)), probabilities.max(axis=0)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        normalized = _normalize_words(texts)
        text_idx = arrays.owners(normalized.counts)
        sums = [
            np.bincount(text_idx, row, len(texts))
            for row in self._probabilities(normalized)
        ]
        lang, score = self._likeliest(np.array(sums) / np.maximum(normalized.counts, 1))
        return arrays.to_struct(lang=lang, score=score)

    def _label_words(self, texts: pa.Array) -> pa.ListArray:
        normalized = _normalize_words(texts)
        lang, probability = self._likeliest(self._probabilities(normalized))
        word = normalized.written.filter(normalized.lettered)
        labelled = arrays.to_struct(word=word, lang=lang, probability=probability)
        return arrays.to_lists(labelled, arrays.lengths_to_offsets(normalized.counts))


def _generate_training_batches(
    samples: Sequence[pa.Array], lexicon: _Lexicon
) -> Iterator[tuple[WordSequences, np.ndarray]]:
    """Yield code-switched batches with per-word labels, built from monolingual fragments."""
    rng = np.random.default_rng(0)
    all_words = pa.chunked_array(samples, pa.string()).combine_chunks()
    offsets = arrays.lengths_to_offsets([len(words) for words in samples])
    for _ in range(STEPS_PER_LANGUAGE * len(samples)):
        lang_ids = rng.integers(len(samples), size=FRAGMENTS_PER_STEP)
        starts = rng.integers(offsets[lang_ids], offsets[lang_ids + 1])
        target_lengths = rng.integers(
            1, FRAGMENT_WORDS, FRAGMENTS_PER_STEP, endpoint=True
        )
        lengths = np.minimum(target_lengths, offsets[lang_ids + 1] - starts)
        words = all_words.take(
            arrays.concat_ranges(starts, lengths)
        ).dictionary_encode()
        batch = lexicon.chains(
            words.dictionary, words.indices.to_numpy(), np.array([len(words)])
        )
        yield batch, np.repeat(lang_ids, lengths)


def fit_languages(
    docs: DataFrame, max_docs: int = 4000, max_chars: int = 1000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``max_docs`` excerpts of up to ``max_chars``.

    ``doc_id`` is used only for sampling. Rows with a null in any of these three columns, or whose
    text has no letters, are ignored.
    """
    samples = {}
    labels = docs.select("doc_id", "lang")
    for language, sample in sample_by_label(docs, labels, max_docs, max_chars).items():
        normalized = _normalize_words(pa.array(sample.excerpts, pa.string()))
        if len(normalized.words):
            samples[language] = normalized.distinct.take(normalized.words)
    words = list(samples.values())
    lexicon = _Lexicon.of(words)
    return LanguageModel(
        list(samples),
        lexicon,
        LinearChainCRF.fit(len(words), _generate_training_batches(words, lexicon)),
    )
