"""Compare the ROC AUC of model pairs using DeLong's test (DeLong et al., 1988)."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lead,
    monotonically_increasing_id,
    struct,
)

from blocktime.functions.flight import is_number
from blocktime.operators.curves import ScoreCurve
from blocktime.operators.joins import LookupTable, is_hot_key
from blocktime.session import materialize

MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def _prefilter_scores(predictions_df: DataFrame) -> DataFrame:
    """Return rows with a valid margin, keeping only each model's latest score for hot flight keys.

    Hot keys are deduplicated with map-side aggregation, so no single task receives all their rows.
    """
    key_cols = ("flight_id", "model_name")
    score_cols = ("scored_at", "prediction_id", "margin", "is_delayed")
    scores_df = predictions_df.filter(is_number(col("margin"))).select(
        *key_cols, *score_cols
    )
    is_hot = is_hot_key(predictions_df, ["flight_id"])
    deduplicated_df = (
        scores_df.filter(is_hot)
        .groupBy(*key_cols)
        .agg(F.max(struct(*score_cols)).alias("last"))
    )
    return scores_df.filter(~is_hot).unionByName(
        deduplicated_df.select(*key_cols, "last.*")
    )


def find_shared_flights(predictions_df: DataFrame) -> DataFrame:
    """Return each model pair's latest margins for flights that both scored, where labels match.

    Flights are first deduplicated to one row per model, so the number of models bounds the pairs
    per flight. Both steps share a single shuffle and sort.
    """
    flight_window = Window.partitionBy("flight_id").orderBy(
        "model_name", "scored_at", "prediction_id"
    )
    # The struct distinguishes a null model name from the null that lead() returns on the last row.
    model_key = struct("model_name")
    model_scores = collect_list(struct("model_name", "margin", "is_delayed"))
    return (
        _prefilter_scores(predictions_df)
        .withColumn(
            "is_superseded", lead(model_key).over(flight_window).eqNullSafe(model_key)
        )
        .filter("NOT is_superseded")
        .withColumn(
            "earlier",
            model_scores.over(flight_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("a", explode("earlier"))
        .filter("a.is_delayed = is_delayed")
        .selectExpr(
            *("flight_id", "a.model_name AS model_a", "model_name AS model_b"),
            *("a.margin AS margin_a", "margin AS margin_b", "is_delayed"),
        )
    )


def _with_wins(flights_df: DataFrame) -> DataFrame:
    """Replace the margins with ``wins_a`` and ``wins_b``, computed within each model ``pair``.

    A win is an opposite-class flight that the model ranks correctly against this one. Ties count 0.5.
    """
    unpivoted_df = flights_df.selectExpr(
        "*", "stack(2, 0, margin_a, 1, margin_b) AS (side, score)"
    )
    curve_steps_df = (
        ScoreCurve.exact(unpivoted_df, ["pair", "side"]).materialized().steps
    )
    for side_index, side in enumerate("ab"):
        wins_df = curve_steps_df.filter(col("side") == side_index).selectExpr(
            "pair",
            f"threshold AS margin_{side}",
            "IF(delayed > 0, on_time_rows - false_positives + on_time / 2, NULL) AS if_delayed",
            "IF(on_time > 0, true_positives - delayed / 2, NULL) AS if_on_time",
        )
        lookup = LookupTable.measure(wins_df, ["pair", f"margin_{side}"])
        # A task holds both lookup tables at once, so each gets half of the broadcast size limit.
        lookup = replace(lookup, size_in_bytes=2 * lookup.size_in_bytes)
        flights_df = (
            lookup.attach(flights_df)
            .withColumn(
                f"wins_{side}", expr("IF(is_delayed = 1, if_delayed, if_on_time)")
            )
            .drop(f"margin_{side}", "if_delayed", "if_on_time")
        )
        if side == "a" and not lookup.is_small:
            # Materialize so that hot-key sampling in the next lookup does not rerun the shuffles.
            flights_df = materialize(flights_df)
    return flights_df


def compare_auc(shared_flights_df: DataFrame) -> DataFrame:
    """Return both AUCs and the standard error of their difference for each model pair.

    Expects the output of ``find_shared_flights``. A flight's placement value is the fraction of
    opposite-class flights that a model ranks correctly against it. To reduce shuffle size, rows
    carry a pair ID instead of two model names, and counts are normalized only at the end.
    """
    shared_flights_df = materialize(shared_flights_df)
    class_counts_df = shared_flights_df.groupBy(*MODEL_PAIR_COLUMNS).agg(
        expr("count_if(is_delayed = 1) AS delayed_flights"),
        expr("count_if(is_delayed = 0) AS on_time_flights"),
    )
    pairs_df = materialize(
        class_counts_df.withColumn("pair", monotonically_increasing_id())
    )
    with_pair_id_df = (
        LookupTable.measure(
            pairs_df.select(*MODEL_PAIR_COLUMNS, "pair"), MODEL_PAIR_COLUMNS
        )
        .attach(shared_flights_df)
        .drop(*MODEL_PAIR_COLUMNS)
    )
    wins_by_pair = _with_wins(with_pair_id_df).groupBy("pair")
    moments_df = wins_by_pair.agg(
        expr("avg(wins_a) FILTER (WHERE is_delayed = 1) AS mean_a"),
        expr("avg(wins_b) FILTER (WHERE is_delayed = 1) AS mean_b"),
        expr(
            "var_samp(wins_a - wins_b) FILTER (WHERE is_delayed = 1) AS delayed_variance"
        ),
        expr(
            "var_samp(wins_a - wins_b) FILTER (WHERE is_delayed = 0) AS on_time_variance"
        ),
    )
    variance_terms = [
        f"try_divide({label}_variance, pow({other_label}_flights, 2) * {label}_flights)"
        for label, other_label in [("on_time", "delayed"), ("delayed", "on_time")]
    ]
    return pairs_df.join(moments_df, "pair", "left").selectExpr(
        *class_counts_df.columns,
        *[f"try_divide(mean_{side}, on_time_flights) AS auc_{side}" for side in "ab"],
        f"sqrt({' + '.join(variance_terms)}) AS gap_standard_error",
    )
