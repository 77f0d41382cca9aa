"""Train and apply the model that predicts delay probabilities for the upcoming timetable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from blocktime.functions import rules
from blocktime.models.learners import boosted_trees
from blocktime.models.training import DelayModel, TrainingSet
from blocktime.operators import features
from blocktime.operators.cleaning import STRICT, select_columns


def train_on_history(raw_flights: DataFrame) -> DelayModel:
    """Train gradient-boosted trees on all cleaned flights, without class balancing."""
    return TrainingSet.from_flights(
        STRICT.clean(raw_flights), features.TREE_FEATURES
    ).fit(boosted_trees())


def score_timetable(model: DelayModel, timetable: DataFrame) -> DataFrame:
    """Return each row's ``status`` (invalid, unseen or scored) and, if scored, its ``score``."""
    validated_df = timetable.withColumn("is_valid", rules.passes_rules(rules.SCHEDULE))
    features_df = select_columns(
        validated_df, ["schedule_id", "is_valid", *model.encoder.feature_set.columns]
    )
    return model.score(features_df).select(
        "schedule_id",
        when(~col("is_valid"), "invalid")
        .when(col("score").isNull(), "unseen")
        .otherwise("scored")
        .alias("status"),
        when(col("is_valid"), col("score")).alias("score"),
    )
