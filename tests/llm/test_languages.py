from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, sha2, when

from blocktime.llm import jobs
from blocktime.llm.corpus import read_table, sample_by_label
from blocktime.llm.crf import forward_backward
from blocktime.llm.languages import fit_languages
from tests.llm.corpora import collect_by_id, make_documents_df


@pytest.fixture(scope="module")
def model(spark, medium_source):
    return fit_languages(
        read_table(spark, medium_source, "documents").where("doc_id % 2 = 0")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 5, 3])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        transition_scores = [
            sum(transitions[step] for step in pairwise(path)) for path in paths
        ]
        weights = np.exp(scores[paths, positions].sum(axis=1) + transition_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for step in pairwise(path):
                transition_counts[step] += probability
    for actual, expected in zip(
        forward_backward(scores, transitions, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_source, sample_docs, tmp_path
):
    def run_job(source):
        return (
            jobs.document_languages(spark, source)
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )

    result_pdf = run_job(medium_source)
    held_out = [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sample_docs.index]
    assert list(result_pdf.held_out) == held_out
    assert (result_pdf.lang_pred == sample_docs.lang)[held_out].mean() > 0.98
    assert result_pdf.score.between(0, 1).all()

    relabelled_pdf = sample_docs.assign(lang=sample_docs.lang.mask(held_out, "xx"))
    relabelled_pdf.reset_index()[::-1].to_parquet(tmp_path / "documents.parquet")
    assert run_job(str(tmp_path)).equals(result_pdf)


def test_labels_language_per_word_in_code_switched_text(spark, model, sample_docs):
    held_out_pdf = sample_docs.query("doc_id % 2 == 1 and quality == 1").head(150)
    expected = [
        (w, doc.lang)
        for doc in held_out_pdf.itertuples()
        for w in doc.text.split()[20:32]
    ]
    expected = [(word, lang) for word, lang in expected if word.isalpha()]
    docs_df = make_documents_df(spark, {1: " 42 ".join(word for word, _ in expected)})
    [labelled] = docs_df.select(model.label_words("text")).first()
    assert [entry.word for entry in labelled] == [word for word, _ in expected]
    assert (
        np.mean([entry.lang == lang for entry, (_, lang) in zip(labelled, expected)])
        > 0.95
    )
    transitions = model.field.transitions
    assert list(transitions.argmax(axis=1)) == list(range(len(transitions)))


def test_identify_uses_full_text(spark, model, sample_docs):
    text_by_lang = sample_docs.query("quality == 1").groupby("lang").text.agg(" ".join)
    docs_df = make_documents_df(
        spark, {1: f"{text_by_lang['en'][:20_000]} {text_by_lang['de'][:60_000]}"}
    )
    [prediction] = docs_df.select(model.identify("text")).first()
    assert prediction.lang == "de" and 0.6 < prediction.score < 0.85


def test_handles_edge_case_rows(odd_docs, model):
    rows = odd_docs.select("text", model.identify("text")).collect()
    assert len(rows) == odd_docs.count()
    for text, prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in model.languages and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0)


def test_predicts_undetermined_without_usable_training_data(spark, no_docs):
    rows = [(1, "words", None), (2, "123", "en"), (3, None, "en")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for model in map(fit_languages, (docs_df, docs_df.limit(0))):
        predictions = collect_by_id(
            docs_df.withColumn("guess", model.identify("text")), "guess"
        )
        assert set(predictions.values()) == {("und", 0)}
        assert no_docs.select(model.identify("text")).collect() == []


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    label = when(col("id") < 3, "rare").otherwise("common").alias("lang")
    docs_df = spark.range(5000).select(col("id").alias("doc_id"), label)
    docs_df = docs_df.withColumn("text", sha2(col("doc_id").cast("string"), 256))
    samples = sample_by_label(docs_df, docs_df.drop("text"), max_docs=100, max_chars=20)
    assert [sample.population for sample in samples.values()] == [4997, 3]
    assert (
        len(samples["rare"].excerpts) == 3
        and 25 < len(samples["common"].excerpts) <= 97
    )
    assert {len(excerpt) for excerpt in samples["common"].excerpts} == {20}
    with pytest.raises(ValueError, match="more values"):
        sample_by_label(docs_df, docs_df.drop("lang"), max_docs=100, max_chars=20)
