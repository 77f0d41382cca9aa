"""Model inspection: linear weights, staged boosting metrics and permutation importance."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lead,
    lit,
    posexplode,
    struct,
)

from blocktime.functions.draws import random_hash
from blocktime.models.leaves import LeafTables
from blocktime.models.training import FLIGHT_COUNT_COL, DelayModel, merge_examples
from blocktime.models.trees import SparseBoostingModel
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.features import Encoding
from blocktime.operators.ordering import compute_range_bounds
from blocktime.session import materialize
from blocktime.sources.literals import create_literal_df

# Each task sorts about this many flights and scores their permutations, regardless of table size.
SHUFFLED_FLIGHTS_PER_TASK = 100_000


def get_linear_weights(model: DelayModel) -> DataFrame:
    """Return a linear model's intercept and its weight per category level and numeric feature.

    A feature's last level is dropped from the vector: it is the reference level, with weight 0.
    """
    encoder = model.encoder
    classifier = model.classifier
    spark = encoder.dictionary.levels.sparkSession
    schema = "feature string, category string, weight double"
    if classifier is None:
        return create_literal_df(spark, [], schema)
    weights = classifier.coefficients.toArray().tolist()
    numeric_cols = encoder.feature_set.numbers
    terms = [
        *zip(numeric_cols, weights[-len(numeric_cols) :]),
        ("intercept", classifier.intercept),
    ]
    weights_df = create_literal_df(
        spark, enumerate(weights), "position int, weight double"
    )
    return (
        encoder.dictionary.positions(drop_last=True)
        .join(weights_df, "position", "left")
        .select("feature", "category", coalesce("weight", lit(0.0)).alias("weight"))
        .union(
            create_literal_df(
                spark, [(name, "", weight) for name, weight in terms], schema
            )
        )
    )


def metrics_by_tree_count(model: DelayModel, examples: DataFrame, by: str) -> DataFrame:
    """Compute ``log_loss`` and ``auc`` per group after each boosting iteration (``trees``).

    Each tree is evaluated once; the staged margins are cumulative sums of the tree outputs.
    """
    encoded_df = model.encoder.transform(examples).filter("is_known")
    contributions = []
    if isinstance(model.classifier, SparseBoostingModel):
        contributions = model.classifier.contributions()
    elif model.classifier is not None:
        weighted_trees = zip(model.classifier.trees, model.classifier.treeWeights)
        for tree_id, (tree, weight) in enumerate(weighted_trees):
            encoded_df = tree.setPredictionCol(f"tree_{tree_id}").transform(encoded_df)
            contributions.append(col(f"tree_{tree_id}") * weight)
    margins = array(*accumulate(contributions)).cast("array<double>").alias("margins")
    staged_df = materialize(
        encoded_df.select(by, "is_delayed", FLIGHT_COUNT_COL, margins)
    ).select(
        by,
        "is_delayed",
        FLIGHT_COUNT_COL,
        posexplode("margins").alias("tree", "margin"),
    )
    # Spark's boosted trees compute the delay probability as 1 / (1 + exp(-2 * margin)).
    loss = expr(
        f"sum({FLIGHT_COUNT_COL} * log1p(exp(IF(is_delayed = 1, -2, 2) * margin))) AS loss"
    )
    curve = ScoreCurve.exact(
        staged_df, [by, "tree"], "margin", FLIGHT_COUNT_COL, [loss]
    )
    metrics = curve.area(expr("sum(loss) / sum(delayed + on_time) AS log_loss"))
    return metrics.selectExpr(by, "tree + 1 AS trees", "log_loss", "auc")


def _partition_hash_ring(hashed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition the rows by their random hash (``ticket``).

    Hashes are uniform, so each partition (``arc``) covers an equal range. The first row of each
    partition is copied to the end of the previous one (flagged ``is_guest``) to close the ring.
    """
    partition_id = expr(
        f"int(shiftright((shiftright(ticket, 32) + {2**31}) * {num_partitions}, 32))"
    )
    assigned_df = hashed_df.withColumns({"arc": partition_id, "is_guest": lit(False)})
    min_hashes = sorted(assigned_df.groupBy("arc").min("ticket").collect())
    boundaries = [
        (min_hash, min_hashes[i - 1].arc) for i, (_, min_hash) in enumerate(min_hashes)
    ]
    boundaries_df = create_literal_df(
        hashed_df.sparkSession, boundaries, "ticket bigint, arc int"
    )
    overlap_df = hashed_df.join(broadcast(boundaries_df), "ticket").withColumn(
        "is_guest", lit(True)
    )
    return assigned_df.unionByName(overlap_df).repartitionById(num_partitions, "arc")


def _with_next_value(
    ring_df: DataFrame, columns: Sequence[str], value: Column
) -> DataFrame:
    """Add ``next``, the following row's value in ``ticket`` order, wrapping around at the end."""
    window = Window.partitionBy("arc").orderBy(
        "is_guest", "ticket", *columns, "is_delayed"
    )
    return ring_df.withColumn("next", lead(value).over(window)).filter("NOT is_guest")


def _count_scores(
    trees: LeafTables, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feature_matrices = [
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in ("own", "next")
        ]
        labels = batch["is_delayed"].to_numpy()
        for permuted_idx, scores in enumerate(trees.variant_scores(*feature_matrices)):
            for label in np.unique(labels):
                unique_scores, counts = np.unique(
                    scores[labels == label], return_counts=True
                )
                keys = [
                    np.full(len(unique_scores), key, np.int32)
                    for key in (permuted_idx, label)
                ]
                output_cols = ["mixed", "is_delayed", "score", FLIGHT_COUNT_COL]
                yield pa.record_batch([*keys, unique_scores, counts], output_cols)


def _score_permutations(model: DelayModel, ring_df: DataFrame) -> DataFrame:
    """Return partial flight counts per score, taking each feature in turn from the next flight.

    ``mixed`` is the 1-based index of the permuted feature, or 0 for the unpermuted baseline.
    Permuted rows are scored in the task that generates them.
    """
    feature_set = model.encoder.feature_set
    classifier = model.classifier
    columns = feature_set.columns
    if feature_set.encoding == Encoding.INDEX and isinstance(
        classifier, GBTClassificationModel
    ):
        encoded_df = model.encoder.transform(ring_df).withColumn(
            "own", vector_to_array("features")
        )
        paired_df = _with_next_value(encoded_df, columns, col("own")).select(
            "own", "next", "is_delayed"
        )
        count_fn = partial(
            _count_scores, LeafTables.of(ring_df.sparkSession, classifier)
        )
        return paired_df.mapInArrow(
            count_fn,
            f"mixed int, is_delayed int, score double, {FLIGHT_COUNT_COL} bigint",
        )
    variants = [
        struct(
            lit(permuted_idx).alias("mixed"),
            *[f"next.{c}" if c == permuted_col else c for c in columns],
        )
        for permuted_idx, permuted_col in enumerate(["", *columns])
    ]
    paired_df = _with_next_value(ring_df, columns, struct(*columns))
    permuted_df = paired_df.select("arc", "is_delayed", inline(array(*variants)))
    return merge_examples(model.score(permuted_df), ["arc", "mixed", "score"])


def permutation_importance(model: DelayModel, flights: DataFrame) -> DataFrame:
    """Compute the drop in AUC when each feature is permuted across the scorable flights.

    The permutation is a circular shift over a random ordering: each flight takes the next one's
    value. All features share the ordering, so the flights are sorted only once. The result is empty
    if either class is missing or there is no fitted classifier.
    """
    columns = model.encoder.feature_set.columns
    dictionary = model.encoder.dictionary
    scorable_df = dictionary.index(flights).filter(dictionary.all_known())
    hashed_df = materialize(
        scorable_df.select(
            *columns, "is_delayed", random_hash("permutation").alias("ticket")
        )
    )
    row_count = hashed_df.count()
    group_cols = ["mixed", "score"]
    num_partitions = max(math.ceil(row_count / SHUFFLED_FLIGHTS_PER_TASK), 1)
    partial_counts = _score_permutations(
        model, _partition_hash_ring(hashed_df, num_partitions)
    )
    score_counts = merge_examples(
        partial_counts.repartition(num_partitions, *group_cols),
        group_cols,
        FLIGHT_COUNT_COL,
    )
    range_bounds = compute_range_bounds(model.score(hashed_df), "score")
    curve = ScoreCurve.exact(
        score_counts, ["mixed"], flights_per_row=FLIGHT_COUNT_COL, limits=range_bounds
    )
    auc_rows = curve.area().select("mixed", "auc").dropna().collect()
    aucs = {["", *columns][permuted_idx]: auc for permuted_idx, auc in auc_rows}
    return create_literal_df(
        flights.sparkSession,
        [
            (name, row_count, aucs[""], aucs[name], aucs[""] - aucs[name])
            for name in columns
            if aucs
        ],
        "feature string, scored_rows bigint, base_auc double, shuffled_auc double, "
        "importance double",
    )
