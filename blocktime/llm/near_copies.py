"""Near-duplicate detection using a Chosen Path similarity join on MinHash signatures.

1. Collapse documents with identical shingle sets into one equivalence class, so exact duplicates
   add no further work.
2. Partition the classes into nodes using Chosen Path trees.
3. Compare all members of each small node with a bitmap filter, which has no false negatives. Only
   a spanning forest of the candidate pairs is verified against the full shingle sets, so a group
   of n near-duplicates needs O(n) verifications rather than O(n^2).
4. Verify the remaining candidate pairs that still span two components. The result is therefore
   the connected components of all matches between classes that share a node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    size,
    sort_array,
    struct,
    xxhash64,
)

from blocktime.llm import shingles
from blocktime.llm.arrays import Batches
from blocktime.llm.chosen_path import ChosenPathForest
from blocktime.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    rebatch_edges,
    build_spanning_forest,
)
from blocktime.llm.corpus import select_id_and_text, deduplicate_by_id, settle
from blocktime.llm.crowds import build_unresolved_cells, sample_trial_cells
from blocktime.operators.joins import build_key_filter


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component = coalesce("partner", "doc_id")
    return (
        df.join(components, "doc_id", "left")
        .withColumn("component", component)
        .drop("partner")
    )


def _group_cell_members(cells: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row of ``members`` for each cell that spans multiple components.

    The same documents often share a cell in many trees, so cells are deduplicated before joining
    the bitmaps. Rows are sorted so that a retried task selects the same spanning forest.
    """
    cell_doc_ids = cells.groupBy("cell").agg(
        sort_array(collect_list("doc_id")).alias("roster")
    )
    memberships = (
        cell_doc_ids.select("roster", xxhash64("roster").alias("cell"))
        .select("cell", explode("roster").alias("doc_id"))
        .repartition("doc_id")
        .distinct()
    )
    member = struct("n_shingles", "doc_id", "component", "bitmap")
    return (
        memberships.join(classes, "doc_id")
        .groupBy("cell")
        .agg(sort_array(collect_list(member)).alias("members"))
        .filter("array_min(members.component) < array_max(members.component)")
        .sortWithinPartitions("cell")
    )


def _find_candidate_pairs(
    members: DataFrame, threshold_pct: int, spanning: bool
) -> DataFrame:
    """Return candidate pairs, or only a spanning forest of the closest ones if ``spanning``."""

    def generate_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for pairs in rebatch_edges(
            shingles.find_candidate_edges(batches, threshold_pct)
        ):
            pairs = pairs.sort_by("distance").drop_columns("distance")
            yield pairs.filter(build_spanning_forest(pairs)[2]) if spanning else pairs

    ordered_pair = (
        "greatest(doc_id, partner) AS doc_id",
        "least(doc_id, partner) AS partner",
    )
    return (
        members.mapInArrow(generate_pairs, EDGE_SCHEMA)
        .selectExpr(*ordered_pair)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Flag whether each pair's exact Jaccard similarity meets the threshold."""
    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("partner", "others"), "partner"
    )
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    is_match = (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
    return joined.select("doc_id", "partner", is_match.alias("confirmed"))


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank text has no shingles and never
    matches. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. There are no false positives. The cells compared by a task
    contain at most about ``2 * leaf_size`` documents.

    Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the greatest text.
    Other columns are ignored, and empty input produces an empty result.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999
    leaf_size: int = 512

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's min id) and ``kept``."""
        return self._groups(select_id_and_text(deduplicate_by_id(docs)))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group, preserving all columns."""
        docs = deduplicate_by_id(docs)
        duplicates = settle(
            self._groups(select_id_and_text(docs)).filter("NOT kept").select("doc_id")
        )
        return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")

    def _groups(self, texts: DataFrame) -> DataFrame:
        sketches = settle(shingles.build_sketches(texts, self.shingle_words))
        sketch_cols = ("n_shingles", "signature", "bits", "bitmap")
        classes = settle(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *[first(name).alias(name) for name in sketch_cols]
            )
        )
        digest_components = _with_component(classes, self._link(texts, classes)).select(
            "digest", "component"
        )
        component = coalesce("component", "doc_id")
        return sketches.join(digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )

    def _link(self, texts: DataFrame, classes: DataFrame) -> DataFrame:
        """Map each equivalence class to the smallest id in its connected component."""
        leaves, clusters = ChosenPathForest(
            self.percent / 100, self.recall, self.leaf_size
        ).grow(classes)
        cells = leaves = leaves.select(col("node").alias("cell"), "doc_id")
        if clusters:
            cells = cells.union(sample_trial_cells(clusters, self.leaf_size))
        members = _group_cell_members(
            cells, classes.withColumn("component", col("doc_id"))
        )
        candidate_pairs = settle(
            _find_candidate_pairs(members, self.percent, spanning=True)
        )

        candidate_ids = candidate_pairs.select(
            explode(array("doc_id", "partner")).alias("doc_id")
        )
        if clusters:
            candidate_ids = candidate_ids.union(clusters.select("doc_id"))
        filter_candidates = build_key_filter(
            settle(candidate_ids.distinct()), ["doc_id"]
        )
        shingle_sets = settle(
            shingles.build_shingle_sets(filter_candidates(texts), self.shingle_words)
        )
        checked_pairs = settle(
            _verify_pairs(candidate_pairs, shingle_sets, self.percent)
        )
        components = connected_components(
            checked_pairs.filter("confirmed").drop("confirmed")
        )
        if not clusters and checked_pairs.filter("NOT confirmed").isEmpty():
            return components

        cells = leaves
        if clusters:
            labelled_clusters = _with_component(clusters, components)
            cells = cells.union(
                build_unresolved_cells(
                    labelled_clusters, shingle_sets, self.percent, self.leaf_size
                )
            )
        members = _group_cell_members(
            cells, _with_component(filter_candidates(classes), components)
        )
        checked_pairs = _verify_pairs(
            _find_candidate_pairs(members, self.percent, spanning=False),
            shingle_sets,
            self.percent,
        )
        new_edges = settle(checked_pairs.filter("confirmed").drop("confirmed"))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.unionByName(new_edges))
        )
