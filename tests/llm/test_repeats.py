from random import Random

import pytest

from blocktime.llm import jobs
from blocktime.llm.repeats import remove_repeats
from tests.helpers import assert_equals_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_words,
)


def assert_matches_brute_force(docs, texts, min_words: int, anchor_words: int) -> None:
    actual = collect_by_id(
        remove_repeats(docs, min_words, anchor_words), "text", "n_words", "n_removed"
    )
    expected = brute_force.remove_repeated_windows(texts, min_words)
    assert actual.keys() == expected.keys()
    for doc_id, (text, n_words, n_removed) in actual.items():
        assert brute_force.words(text) == expected[doc_id]
        assert (
            n_words
            == len(brute_force.words(texts[doc_id]))
            == n_removed + len(expected[doc_id])
        )
        assert n_removed or text == texts[doc_id]


def test_job_matches_reference_sql(spark, medium_source):
    result = jobs.repeated_passages(spark, medium_source)
    assert_equals_sql(
        result, jobs.get_reference_sql("repeated_passages"), medium_source
    )


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_TEXTS, 13, 6)


def test_empty_table(no_docs):
    assert_matches_brute_force(no_docs, {}, 13, 6)


def test_removes_maximal_repeats_and_preserves_formatting(spark):
    texts = {
        1: "a b c d e | p q r s",
        2: "new\na b  c d e\tmiddle\n\np q r\n",
        3: "a b x c d",
        4: "e middle p",
        5: "z z z z z",
    }
    assert collect_by_id(
        remove_repeats(make_documents_df(spark, texts), 3, 2), "text", "spans"
    ) == {
        1: (texts[1], []),
        2: ("new\nmiddle", [(1, 6), (7, 10)]),
        3: (texts[3], []),
        4: ("", [(0, 3)]),
        5: (texts[5], []),
    }


@pytest.mark.parametrize(
    ("vocabulary", "min_words", "anchor_words"), [(2, 13, 6), (4, 7, 2)]
)
def test_handles_frequent_anchor_collisions(spark, vocabulary, min_words, anchor_words):
    rng = Random(vocabulary)
    texts = {
        n: " ".join(random_words(rng, rng.randrange(300), vocabulary))
        for n in range(40)
    }
    assert_matches_brute_force(
        make_documents_df(spark, texts), texts, min_words, anchor_words
    )


def test_handles_high_frequency_passage_and_chained_near_duplicates(spark, configure):
    rng = Random(7)
    passage = random_words(rng, 60)
    words = random_words(rng, 500)
    texts = []
    for _ in range(150):
        words = replace_random_words(rng, words, 2).split()
        texts += [
            " ".join(words),
            " ".join([*random_words(rng, 9), *passage, *random_words(rng, 9)]),
        ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_brute_force(make_documents_df(spark, texts), texts, 50, 20)


def test_anchor_words_must_be_less_than_min_words(no_docs):
    with pytest.raises(ValueError, match="anchor_words"):
        remove_repeats(no_docs, 5, 5)
