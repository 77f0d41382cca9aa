"""Exact matching within clusters: nodes too large to compare pairwise and too dense to split.

Comparing a few random blocks merges most of a cluster into one connected component, whose members
need no further comparison with each other. The remaining members are compared with all others,
block by block. When many remain, prefix filtering (Bayardo, Ma and Srikant, 2007) first prunes
the pairs that cannot reach the similarity threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from blocktime.llm.corpus import settle

# The first pass assigns a document to one block in each of up to this many of its clusters.
NUM_TRIALS = 4
# Above this many blocks outside the main component, prefix filtering is cheaper than comparing.
MAX_REST_BLOCKS = 8
# Shingles whose document frequency is at least this fraction of the pool size share one key.
COMMON_SHARE = 1 / 16


def sample_trial_cells(clusters: DataFrame, block_size: int) -> DataFrame:
    """Assign cluster members to random blocks. ``build_unresolved_cells`` covers missed pairs."""
    doc_window = Window.partitionBy("doc_id").orderBy(xxhash64("node", "doc_id"))
    ranked = clusters.select(
        "node", "doc_id", row_number().over(doc_window).alias("trial")
    )
    assignments = settle(ranked.filter(col("trial") <= NUM_TRIALS))
    block = pmod(xxhash64("doc_id", "node"), ceil(col("count") / block_size))
    with_counts = assignments.join(settle(assignments.groupBy("node").count()), "node")
    return with_counts.select(xxhash64("node", block).alias("cell"), "doc_id")


def _pool_clusters(clusters: DataFrame) -> DataFrame:
    """Group clusters into pools by largest component, flagging its members as ``inside``."""
    component_sizes = clusters.groupBy("node", "component").count()
    main_component = max_by("component", struct("count", "component")).alias("pool")
    pooled = clusters.join(
        settle(component_sizes.groupBy("node").agg(main_component)), "node"
    )
    return pooled.selectExpr("pool", "doc_id", "component = pool AS inside").distinct()


def _with_blocks(pools: DataFrame, block_size: int) -> DataFrame:
    """Add ``core`` and ``rest`` block counts, dropping pools with no pairs left to compare."""
    pools = settle(pools)
    block_counts = pools.groupBy("pool").agg(
        count("*").alias("members"),
        ceil(count_if("inside") / block_size).alias("core"),
        ceil(count_if(~col("inside")) / block_size).alias("rest"),
    )
    return pools.join(settle(block_counts.filter("rest > 0 AND members > 1")), "pool")


def _split_by_rarest_shingle(
    pools: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Split pools by prefix shingle: one that could be the rarest shared by a matching pair.

    Such a pair overlaps only on that shingle and more frequent ones, which bounds the set size of
    a match. A document is kept only in pools whose smallest set is within its bound.
    """
    size = F.size("shingles").cast("long").alias("size")
    exploded = shingle_sets.join(pools, "doc_id", "semi").select(
        "doc_id", size, explode("shingles")
    )
    doc_freqs = settle(exploded.groupBy("col").count().filter("count > 1"))
    freq_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "col")
    )
    prefixes = (
        exploded.join(doc_freqs, "col")
        .withColumn(
            "limit", freq_rank.cast("long") * (100 + percent) / percent - col("size")
        )
        .filter(floor("limit") * 100 >= percent * col("size"))
    )
    rare_shingle = when(col("count") < COMMON_SHARE * col("members"), col("col"))
    assignments = settle(
        pools.join(prefixes, "doc_id")
        .groupBy(
            xxhash64("pool", rare_shingle).alias("pool"), "doc_id", "inside", "size"
        )
        .agg(F.max("limit").alias("limit"))
    )
    min_sizes = settle(assignments.groupBy("pool").agg(F.min("size").alias("smallest")))
    candidates = assignments.join(min_sizes, "pool").filter(
        col("smallest") <= col("limit")
    )
    return candidates.select("pool", "doc_id", "inside")


def build_unresolved_cells(
    clusters: DataFrame, shingle_sets: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Build cells (block pairs) covering every unresolved candidate pair within a cluster.

    ``clusters`` lists the members of each ``node`` with their current ``component``.
    """
    pools = _with_blocks(_pool_clusters(settle(clusters)), block_size)
    is_oversized = col("rest") > MAX_REST_BLOCKS
    if not pools.filter(is_oversized).isEmpty():
        subpools = _split_by_rarest_shingle(
            settle(pools.filter(is_oversized)), shingle_sets, percent
        )
        pools = pools.filter(~is_oversized).unionByName(
            _with_blocks(subpools, block_size)
        )
    doc_hash = "xxhash64(doc_id)"
    return pools.selectExpr(
        "pool",
        "doc_id",
        f"if(inside, rest + pmod({doc_hash}, core), pmod({doc_hash}, rest)) AS own",
        "explode(sequence(0, if(inside, rest, rest + core) - 1)) AS other",
    ).selectExpr(
        "xxhash64(pool, least(own, other), greatest(own, other)) AS cell", "doc_id"
    )
