"""The email address and passages injected by these tests are synthetic."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpora import collect_by_id


def run_stages(spark, docs, output_dir) -> dict:
    """Run each stage, write its output to Parquet and return the results by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        results[name] = docs = spark.read.parquet(str(output_dir / name))
    return results


@pytest.fixture
def planted(sample_docs) -> pd.DataFrame:
    """Return high-quality documents plus one synthetic document to trigger each cleaning stage."""
    good_docs = sample_docs.query("quality == 1 and 2000 < n_chars < 6000")
    good_docs = good_docs[~good_docs.text.str.contains("[0-9]")]
    first, second, third = good_docs.query("lang == 'en'").text[:3]
    french = good_docs.query("lang == 'fr'").text.iloc[0]

    def reverse_leading_words(text: str) -> str:
        return " ".join(text.split()[:200][::-1])

    texts = {
        5001: f"{reverse_leading_words(first)} {reverse_leading_words(french)}",
        5002: f"{first} the end",
        5003: f"{reverse_leading_words(second)}\n{' '.join(first.split()[20:80])}",
        5004: f"{reverse_leading_words(third)}{' the' * 20} kim@example.org",
    }
    synthetic_docs = pd.DataFrame({"text": texts, "lang": "en", "source": "planted"})
    docs = pd.concat([good_docs[synthetic_docs.columns], synthetic_docs]).rename_axis(
        "doc_id"
    )
    return docs.assign(n_chars=docs.text.str.len()).reset_index()


def test_each_stage_applies_its_transformation(spark, planted, tmp_path, library_ids):
    planted.to_parquet(tmp_path / "documents.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *cleaned_dfs, chunks = run_stages(spark, docs, tmp_path).values()
    for result in cleaned_dfs:
        assert result.dtypes == docs.dtypes
        assert result.where("n_chars <> length(text)").isEmpty()

    raw = collect_by_id(docs, "text")
    filtered, deduped, trimmed, sanitised = (
        collect_by_id(result, "text") for result in cleaned_dfs
    )
    assert (
        5001 not in filtered
        and len(filtered) > 0.97 * len(raw)
        and filtered.items() <= raw.items()
    )
    assert (
        5002 in filtered.keys() - deduped.keys() and deduped.items() <= filtered.items()
    )
    assert trimmed[5003] == raw[5003].partition("\n")[0]
    assert sanitised == {
        **trimmed,
        5004: raw[5004].replace("kim@example.org", "[EMAIL]"),
    }

    token_ids = defaultdict(list)
    for chunk in sorted(chunks.collect()):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*library_ids(text), 1] for doc_id, text in sanitised.items()
    }
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        chunks.collect()
    )


def test_edge_case_rows(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("lang", when(col("doc_id") % 2 == 0, "en"))
    *cleaned_dfs, chunks = run_stages(spark, docs, tmp_path).values()
    assert all(result.dtypes == docs.dtypes for result in cleaned_dfs)
    expected = dict.fromkeys([-(2**63), 3, 7, 8, 9, 11], "kept as it is")
    assert collect_by_id(cleaned_dfs[-1], "spans") == expected
    assert {chunk.doc_id for chunk in chunks.collect()} == expected.keys()


def test_empty_table(spark, no_docs, tmp_path):
    results = run_stages(spark, no_docs.withColumn("lang", lit("en")), tmp_path)
    assert all(result.isEmpty() for result in results.values())
