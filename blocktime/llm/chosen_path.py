"""Chosen-path trees, which bucket sets into nodes so that similar sets are likely to share one.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples a few positions of the MinHash signature and has one child per (position, token) pair. Two
sets with similarity s follow a sampled position into the same child with probability s.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from blocktime.llm.corpus import settle
from blocktime.llm.shingles import SIGNATURE_LENGTH

# Expected number of a node's children shared by a pair at the similarity threshold. Above one,
# the pair's probability of sharing some node does not decay to zero as the tree gets deeper.
BRANCHING_FACTOR = 1.2
# Number of levels to descend between node size counts, each of which requires a shuffle.
LEVELS_PER_ROUND = 4
# A node is split further only if each level retains at most this fraction of its pairs.
THINNING_THRESHOLD = 0.8


class LeafNodes(NamedTuple):
    """``(node, doc_id, size)`` rows for the terminal nodes, each containing at least two sets."""

    leaves: DataFrame
    # Oversized nodes whose sets are too similar to separate by further splitting, if any.
    clusters: DataFrame | None


def _descend(frontier_df: DataFrame, branching: float) -> DataFrame:
    """Propagate each set from its current ``nodes`` down ``LEVELS_PER_ROUND`` levels.

    A node's id is the hash of its path and determines how many and which positions it samples.
    """
    frac_part, int_part = math.modf(branching)
    min_branches, max_branches = (
        lit(list(range(int(int_part) + n))).cast("array<int>") for n in (0, 1)
    )
    branches = when(
        col("node") < int((frac_part - 0.5) * 2**64), max_branches
    ).otherwise(min_branches)
    token = expr(
        f"substring(signature, 2 * int(pmod(choice, {SIGNATURE_LENGTH})) + 1, 2)"
    )
    paths_df = frontier_df.select("doc_id", "signature", explode("nodes").alias("node"))
    for _ in range(LEVELS_PER_ROUND):
        paths_df = (
            paths_df.withColumn("turn", explode(branches))
            .withColumn("choice", xxhash64("node", "turn"))
            .select("doc_id", "signature", xxhash64("choice", token).alias("node"))
        )
    return paths_df.select("node", "doc_id")


@dataclass(frozen=True)
class ChosenPathForest:
    """Independent trees in which a pair at ``similarity`` collides with probability ``recall``."""

    similarity: float
    recall: float
    leaf_size: int

    @property
    def branching(self) -> float:
        """The mean number of signature positions sampled per node."""
        return BRANCHING_FACTOR / self.similarity

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        Derived from the extinction probability of a pair's shared paths, a branching process.
        """
        length = SIGNATURE_LENGTH
        match_prob = self.similarity
        matches = np.arange(length + 1)
        binomial_coeffs = np.array(
            [math.comb(length, count) for count in matches], float
        )
        match_pmf = (
            binomial_coeffs
            * match_prob**matches
            * (1 - match_prob) ** (length - matches)
        )
        frac_part, int_part = math.modf(self.branching)
        extinction_prob = np.zeros(length + 1)
        for _ in range(200):
            branch_extinction = 1 - matches / length * (1 - extinction_prob)
            extinction_prob = branch_extinction**int_part * (
                1 - frac_part + frac_part * branch_extinction
            )
        for num_trees in range(1, 1000):
            if match_pmf @ extinction_prob**num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            f"Recall {self.recall} is out of reach at similarity {self.similarity}."
        )

    def _tightness(self, oversized_df: DataFrame, sketches_df: DataFrame) -> DataFrame:
        """Flag nodes as ``tight`` if their mean similarity is too high for splitting to help."""
        bit_counts_sql = ", ".join(
            f"count_if(getbit(bits, {bit}) = 1)" for bit in range(64)
        )
        similarity_sql = (
            "aggregate(ones, 0D, (total, n) -> total + pow(2 * n / size - 1, 2)) / 64"
        )
        return (
            oversized_df.join(sketches_df, "doc_id")
            .groupBy("node", "size")
            .agg(expr(f"array({bit_counts_sql}) AS ones"))
            .select(
                "node",
                (expr(similarity_sql) * self.branching > THINNING_THRESHOLD).alias(
                    "tight"
                ),
            )
        )

    def grow(self, sketches_df: DataFrame) -> LeafNodes:
        """Grow all trees together until each node fits ``leaf_size`` or is too similar to split."""
        num_trees = self.trees
        roots = [
            (2 * tree + 1) * 2**63 // num_trees - 2**63 for tree in range(num_trees)
        ]
        frontier_df = sketches_df.withColumn("nodes", lit(roots).cast("array<long>"))
        leaves, clusters = [], []
        while True:
            paths_df = _descend(frontier_df, self.branching)
            sizes_df = settle(
                paths_df.groupBy("node")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            assignments_df = settle(paths_df.join(sizes_df, "node"))
            is_leaf = col("size") <= self.leaf_size
            leaves.append(assignments_df.filter(is_leaf))
            if sizes_df.filter(~is_leaf).isEmpty():
                break
            oversized_df = assignments_df.filter(~is_leaf)
            tightness_df = settle(self._tightness(oversized_df, sketches_df))
            any_tight, all_tight = tightness_df.agg(
                bool_or("tight"), bool_and("tight")
            ).first()
            if all_tight:
                clusters.append(oversized_df)
                break
            if any_tight:
                flagged_df = settle(oversized_df.join(tightness_df, "node"))
                clusters.append(flagged_df.filter("tight").drop("tight"))
                oversized_df = flagged_df.filter("NOT tight")
            next_nodes_df = oversized_df.groupBy("doc_id").agg(
                collect_list("node").alias("nodes")
            )
            frontier_df = settle(
                next_nodes_df.join(sketches_df.select("doc_id", "signature"), "doc_id")
            )
        union = DataFrame.unionByName
        return LeafNodes(
            reduce(union, leaves), reduce(union, clusters) if clusters else None
        )
