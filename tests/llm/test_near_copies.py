from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import collect_list

from blocktime.llm import components, crowds, jobs, shingles
from blocktime.llm.chosen_path import ChosenPathForest
from blocktime.llm.near_copies import NearDuplicateDetector
from blocktime.session import BROADCAST_BYTES
from tests.helpers import assert_equals_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_words,
)


def groups(detector: NearDuplicateDetector, docs_df) -> dict[int, tuple]:
    return collect_by_id(detector.groups(docs_df), "n_shingles", "component_id", "kept")


def test_job_matches_reference_sql(spark, medium_source):
    result_df = jobs.near_duplicates(spark, medium_source)
    assert_equals_sql(
        result_df, jobs.get_reference_sql("near_duplicates"), medium_source
    )


def test_handles_edge_case_rows(odd_docs):
    expected = brute_force.near_duplicate_groups(EDGE_CASE_TEXTS, 5)
    assert groups(NearDuplicateDetector(), odd_docs) == expected
    deduped_df = NearDuplicateDetector().deduplicate(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_by_id(deduped_df, "text") == {
        key: text for key, text in EDGE_CASE_TEXTS.items() if expected[key][2]
    }


def test_empty_table(no_docs):
    assert groups(NearDuplicateDetector(), no_docs) == {}


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = {
        5: "a b c d",
        3: "a b c d e",
        4: "A B C D E F",
        9: "a b c",
        7: "a b c d f g h",
    }
    assert groups(
        NearDuplicateDetector(shingle_words=1), make_documents_df(spark, texts)
    ) == {
        3: (5, 3, True),
        4: (6, 3, False),
        5: (4, 3, False),
        7: (7, 7, True),
        9: (3, 9, True),
    }


@pytest.mark.parametrize("rest_blocks", [0, 1000])
def test_large_duplicate_and_template_clusters_match_brute_force(
    spark, configure, monkeypatch, rest_blocks
):
    monkeypatch.setattr(crowds, "MAX_REST_BLOCKS", rest_blocks)
    rng = Random(3)
    base = random_words(rng, 90)
    template = random_words(rng, 40)
    texts = [replace_random_words(rng, base, rng.randrange(12)) for _ in range(250)]
    texts += [" ".join(base)] * 200
    pages = [template + random_words(rng, 25) for _ in range(200)]
    texts += [" ".join(page) for page in pages] + [
        replace_random_words(rng, page, 2) for page in pages[:60]
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    configure(BROADCAST_BYTES.name, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = groups(
        NearDuplicateDetector(shingle_words=2, leaf_size=12),
        make_documents_df(spark, texts),
    )
    assert actual == brute_force.near_duplicate_groups(texts, 2)


def get_single_cluster_cells(spark, texts: dict[int, str]) -> dict[int, list[int]]:
    """Return each document's cells, assuming a single cluster with no known edges."""
    shingles_df = shingles.build_shingle_sets(make_documents_df(spark, texts), 1)
    cells_df = crowds.build_unresolved_cells(
        shingles_df.selectExpr("0 node", "doc_id", "doc_id component"),
        shingles_df,
        80,
        8,
    )
    return collect_by_id(
        cells_df.groupBy("doc_id").agg(collect_list("cell").alias("cells")), "cells"
    )


def test_prefix_filtering_keeps_all_similar_pairs_in_cluster(spark):
    rng = Random(8)
    common = random_words(rng, 30)
    rare = random_words(rng, 100)
    word_sets = [
        {*rng.sample(common, rng.randint(24, 30)), *rng.sample(rare, rng.randint(0, 7))}
        for _ in range(300)
    ]
    cells = get_single_cluster_cells(spark, dict(enumerate(map(" ".join, word_sets))))
    for (left_id, left_words), (right_id, right_words) in combinations(
        enumerate(word_sets), 2
    ):
        if 100 * len(left_words & right_words) >= 80 * len(left_words | right_words):
            assert not set(cells[left_id]).isdisjoint(cells[right_id])


def test_shared_template_avoids_all_pairs_comparison(spark):
    rng = Random(9)
    template = random_words(rng, 80)
    pages = {n: " ".join(template + random_words(rng, 12, 10**12)) for n in range(2000)}
    assert get_single_cluster_cells(
        spark, {**pages, 2000: f"{pages[7]} more"}
    ).keys() == {7, 2000}


def test_pairs_at_threshold_meet_target_recall_with_small_leaves(spark):
    rng, texts = Random(4), {}
    for pair in range(1500):
        words = random_words(rng, 50, 10**9)
        texts[2 * pair], texts[2 * pair + 1] = " ".join(words[:45]), " ".join(words[5:])
    nodes = ChosenPathForest(0.8, 0.99, 8).grow(
        shingles.build_sketches(make_documents_df(spark, texts), 1)
    )
    assert nodes.clusters is None
    assert nodes.leaves.filter("size <> 2").isEmpty()
    assert nodes.leaves.select("doc_id").distinct().count() >= 0.99 * len(texts)


def test_higher_recall_requires_more_trees():
    assert ChosenPathForest(0.8, 0.9, 8).trees < ChosenPathForest(0.8, 0.999, 8).trees
    with pytest.raises(ValueError, match="out of reach"):
        ChosenPathForest(0.01, 0.999, 8).grow(None)


def test_connected_components_of_long_chain_and_hub_across_partitions(
    spark, configure, monkeypatch
):
    nodes = Random(5).sample(range(-2000, 2000), 1200)
    edges = [
        *pairwise(nodes[:400]),
        *[(5000, node) for node in nodes[400:]],
        (7000, 7000),
    ]
    Random(6).shuffle(edges)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 50)
    components_df = components.connected_components(
        spark.createDataFrame(edges, components.EDGE_SCHEMA)
    )
    expected = brute_force.connected_components([*nodes, 5000, 7000], edges)
    assert collect_by_id(components_df, "partner") == {
        node: root for node, root in expected.items() if node != root
    }
