import math
from collections import Counter
from random import Random
from zlib import crc32

import pytest

from blocktime.llm import jobs, likelihood
from blocktime.llm.compression import fit_compression_classifier
from blocktime.llm.corpus import read_table
from blocktime.llm.likelihood import QualityRules, log_ratios
from tests.helpers import pairwise_auc
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df


@pytest.fixture(scope="module")
def classifier(spark, medium_source):
    docs, labels = (
        read_table(spark, medium_source, name) for name in ("documents", "labels")
    )
    return fit_compression_classifier(docs, labels)


def test_compression_job_is_accurate_on_holdout_without_label_leakage(
    spark, medium_source, sample_docs, tmp_path
):
    def run_job(source):
        return (
            jobs.compression_quality(spark, source)
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    predictions = run_job(medium_source)
    is_held_out = [crc32(str(doc_id).encode()) % 3 == 1 for doc_id in sample_docs.index]
    assert list(predictions.held_out) == is_held_out
    assert (predictions.predicted == (predictions.score >= 0.5)).all()
    holdout = predictions.join(sample_docs)[is_held_out].dropna(subset="quality")
    assert (holdout.predicted == holdout.quality).mean() > 0.95
    assert pairwise_auc(holdout.quality, holdout.score) > 0.9
    assert holdout.score.mean() == pytest.approx(holdout.quality.mean(), abs=0.05)

    flipped_labels = sample_docs.quality.mask(is_held_out, 1 - sample_docs.quality)
    flipped_docs = sample_docs.assign(
        quality=flipped_labels.astype("Int32")
    ).reset_index()
    flipped_docs.to_parquet(tmp_path / "documents.parquet")
    flipped_docs[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    assert run_job(str(tmp_path)).equals(predictions)


def test_low_quality_suffix_lowers_score(spark, classifier, sample_docs):
    good_text = " ".join(sample_docs.query("quality == 1").text)[:30_000]
    noisy_text = "!! ".join(good_text.upper().split())
    docs = make_documents_df(spark, {1: good_text, 2: f"{good_text} {noisy_text * 3}"})
    scores = collect_by_id(docs.withColumn("score", classifier.score("text")), "score")
    assert scores[1] > 0.5 > scores[2]


def test_compression_classifier_scores_edge_case_rows(odd_docs, no_docs, classifier):
    rows = odd_docs.select("text", classifier.score("text")).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= score <= 1 for _, score in rows)
    assert dict(rows)[None] == dict(rows)[""]
    assert no_docs.select(classifier.score("text")).collect() == []


@pytest.mark.parametrize(
    ("labelled", "side"),
    [
        ([], 0),
        ([("a", None), (None, 1), ("b", 7)], 0),
        ([("a", 1)], 1),
        ([("a", 0)], -1),
    ],
)
def test_missing_class_yields_constant_score(spark, odd_docs, labelled, side):
    rows = [(doc_id, *row) for doc_id, row in enumerate(labelled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    classifier = fit_compression_classifier(docs, docs)
    [(score,)] = set(odd_docs.select(classifier.score("text")).collect())
    assert (score > 0.5) - (score < 0.5) == side


def test_classifier_fits_on_two_short_examples(spark):
    rows = [(1, "calm words", 1), (2, "!!!", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = docs.select(fit_compression_classifier(docs, docs).score("text")).collect()
    assert all(0 <= score <= 1 for (score,) in scores)


def test_rules_job_matches_reference_counts_and_rejects_low_quality(
    spark, medium_source, sample_docs
):
    result = (
        jobs.quality_rules(spark, medium_source)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    counts = [tuple(row) for row in result.iloc[:, :6].itertuples(index=False)]
    assert counts == list(map(brute_force.text_counts, sample_docs.text))
    assert not result[result.base_failed].kept.any()
    base_passed = result.join(sample_docs)[~result.base_failed]
    assert base_passed.query("quality == 0").kept.mean() < 0.1
    clean_docs = base_passed[
        (base_passed.n_symbols == 0) & ~base_passed.text.str.contains("!!")
    ]
    assert clean_docs[clean_docs.quality.isna()].kept.mean() > 0.98


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(
    spark, odd_docs, no_docs
):
    rng = Random(2)
    fragments = [
        "a b ",
        "b ",
        "\n",
        "\r\n",
        " \n",
        "é# ",
        "\x1c",
        "\u00a0",
        "<a> a a a ",
    ]
    repetitive = {
        n: "".join(rng.choices(fragments, k=rng.randrange(90))) for n in range(300)
    }
    docs = odd_docs.unionByName(
        make_documents_df(spark, repetitive), allowMissingColumns=True
    )
    rows = docs.select(
        "text", QualityRules(log_ratios(no_docs, docs)).assess("text")
    ).collect()
    assert len(rows) == docs.count()
    for text, assessment in rows:
        assert assessment[:6] == brute_force.text_counts(text)
        assert (assessment.kept, assessment.log_ratio) == (
            not assessment.base_failed,
            0,
        )
    assert (
        no_docs.select(
            QualityRules(log_ratios(no_docs, no_docs)).assess("text")
        ).collect()
        == []
    )


def test_log_ratio_matches_reference_formula(spark):
    texts = {1: "a b a c", 2: "a b", 3: "z z z z z a", 4: "c"}
    ngrams = {
        n: brute_force.windows(t, 1) + brute_force.windows(t, 2)
        for n, t in texts.items()
    }
    target_counts = Counter(ngrams[1] + ngrams[2])
    corpus_counts = Counter(sum(ngrams.values(), []))
    smoothing = likelihood.SMOOTHING / target_counts.total()

    def compute_log_ratio(ngram: tuple) -> float:
        p_target, p_corpus = (
            counts[ngram] / counts.total() + smoothing
            for counts in (target_counts, corpus_counts)
        )
        return math.log(p_target / p_corpus)

    docs = make_documents_df(spark, texts)
    rules = QualityRules(
        log_ratios(docs.where("doc_id <= 2"), docs), min_log_ratio=0, min_words=1
    )
    actual = collect_by_id(docs.withColumn("found", rules.assess("text")), "found")
    for doc_id, doc_ngrams in ngrams.items():
        expected = sum(map(compute_log_ratio, doc_ngrams)) / len(doc_ngrams)
        assert (actual[doc_id].log_ratio, actual[doc_id].kept) == (
            pytest.approx(expected),
            expected >= 0,
        )


def test_duplicate_texts_do_not_affect_log_ratios(spark):
    texts = {1: "a b a c", 2: "a b", 3: "z z z z z a", 4: "c y"}
    docs = make_documents_df(spark, texts)
    duplicates = {n: texts[1] if n < 0 else texts[4] for n in range(-20, 200)}
    duplicated_docs = make_documents_df(spark, duplicates | texts)
    expected = log_ratios(docs.where("doc_id <= 2"), docs)
    assert expected.any()
    assert (
        log_ratios(
            duplicated_docs.where("doc_id <= 2 AND doc_id != 0"), duplicated_docs
        )
        == expected
    ).all()
