"""Jobs that build category dictionaries and feature vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from blocktime.functions import flight
from blocktime.functions.vectors import non_zero_entries
from blocktime.operators import categories, features, trends
from blocktime.operators.categories import NAMES, NAMES_AND_ROUTE, CategoryDictionary
from blocktime.operators.cleaning import (
    LENIENT,
    OPERATED,
    PLANNED,
    SEASONAL_BINNED,
    STRICT,
    CleaningProfile,
)
from blocktime.operators.features import FeatureSet
from blocktime.sources.datasets import read_flights, read_timetable
from blocktime.sources.output import Output


def _describe_one_hot(encoded_df: DataFrame) -> DataFrame:
    """Select each category's index along with the active position and size of its one-hot vector."""
    columns = []
    for name in NAMES:
        size, indices, _ = non_zero_entries(f"{name}_vec")
        active_index = get(indices, 0)
        columns += [
            f"{name}_idx",
            active_index.alias(f"{name}_slot"),
            size.alias(f"{name}_size"),
        ]
    return encoded_df.select("flight_id", *columns)


def _describe_vectors(
    flights: DataFrame, profile: CleaningProfile, feature_set: FeatureSet
) -> DataFrame:
    clean_df = profile.clean(flights, ["flight_id", "is_delayed", *feature_set.columns])
    return (
        feature_set.fit(clean_df).one_hot_entries(clean_df).drop(*feature_set.columns)
    )


def category_index(spark: SparkSession, source: str) -> DataFrame:
    """Index the airlines, origins, destinations and routes of clean flights by frequency."""
    return CategoryDictionary.fit(
        STRICT.clean(read_flights(spark, source)), NAMES_AND_ROUTE
    ).levels


def encode_clean_flights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Index and one-hot encode the airline, origin and destination of each clean flight.

    Writes ``encoded_flights``, plus ``category_levels`` for applying the same encoding to other data.
    """
    clean_df = STRICT.clean(read_flights(spark, source))
    encoded_df, dictionary = features.encode_categories(clean_df)
    written_tables = Output(spark, output).write_all(
        encoded_flights=encoded_df, category_levels=dictionary.levels
    )
    return _describe_one_hot(written_tables["encoded_flights"])


def encode_operated_flights(spark: SparkSession, source: str) -> DataFrame:
    """Index and one-hot encode unvalidated operated flights, skipping rows with a missing category."""
    encoded_df, _ = features.encode_categories(
        OPERATED.clean(read_flights(spark, source))
    )
    return _describe_one_hot(encoded_df)


def encode_upcoming_flights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Index the timetable with dictionaries fitted on past flights, skipping rows with unseen values."""
    dictionary = CategoryDictionary.fit(STRICT.clean(read_flights(spark, source)))
    indexed_df = dictionary.index(read_timetable(spark, source))
    Output(spark, output).report(
        skipped_rows=indexed_df.filter(~dictionary.all_known()).count()
    )
    return indexed_df.filter(dictionary.all_known()).select(
        "schedule_id", *[f"{name}_idx" for name in NAMES]
    )


def unseen_categories(spark: SparkSession, source: str) -> DataFrame:
    """List the timetable's airlines, airports and routes that never appear in clean past flights."""
    timetable = read_timetable(spark, source).withColumn("route", flight.route())
    historical_df = STRICT.clean(read_flights(spark, source))
    return categories.find_unseen_values(timetable, historical_df, NAMES_AND_ROUTE)


def timetable_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure drift between the timetable and clean past flights, per month and feature.

    Drift ranges from 0 to 1. Model scores are less reliable where it is high.
    """
    historical_df = STRICT.clean(read_flights(spark, source))
    planned_df = PLANNED.clean(read_timetable(spark, source))
    return trends.drift_by_month(
        historical_df, planned_df, NAMES_AND_ROUTE, features.TREE_FEATURES.numbers
    )


def delay_history_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling delay rates for each clean flight's airline, airports and route.

    The window covers the previous 28 days and excludes the flight date to avoid target leakage.
    """
    flights = trends.with_recent_rates(
        STRICT.clean(read_flights(spark, source)), NAMES_AND_ROUTE
    )
    feature_cols = [
        f"{name}_{suffix}"
        for name in NAMES_AND_ROUTE
        for suffix in ("flights", "delay_rate")
    ]
    return flights.select("flight_id", "fl_date", "is_delayed", *feature_cols)


def dummy_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the categories of all raw flights as sparse indicators, keeping every level.

    Writes ``indicators``, which maps each position to its source column and value.
    """
    flights = read_flights(spark, source)
    dictionary = CategoryDictionary.fit(flights, by_frequency=False)
    Output(spark, output).write("indicators", dictionary.positions(drop_last=False))
    encoded_df = categories.one_hot_encode(flights, dictionary)
    return encoded_df.select("flight_id", "indicator_count", "slots")


def departure_time_bins(spark: SparkSession, source: str) -> DataFrame:
    """Bin each operated flight's departure hour, using both 24 and 25 as the end-of-day bound."""
    hours = OPERATED.clean(read_flights(spark, source), ["flight_id", "dep_hour"])
    return hours.withColumns(
        {
            f"time_bin_{end_hour}": flight.time_bin(col("dep_hour"), end_hour)
            for end_hour in (24, 25)
        }
    )


def one_hot_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Assemble vectors of one-hot airline and airports, plus hour, duration, distance and time bin."""
    return _describe_vectors(
        read_flights(spark, source), LENIENT, features.ONE_HOT_WITH_TIME_BIN
    )


def seasonal_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Assemble vectors of one-hot airline, airports and route, plus time bin, flight lengths, month and weekday."""
    return _describe_vectors(
        read_flights(spark, source), SEASONAL_BINNED, features.SEASONAL_FEATURES
    )


def scaled_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Assemble vectors for the factorization machine, with every feature scaled to [0, 1]."""
    return _describe_vectors(
        read_flights(spark, source), STRICT, features.SCALED_FEATURES
    )


def tree_feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Assemble the six features for tree models, marking the first three as categorical."""
    clean_df = STRICT.clean(read_flights(spark, source))
    encoder = features.TREE_FEATURES.fit(clean_df)
    vectors = encoder.transform(clean_df)
    feature_metadata = vectors.schema["features"].metadata
    return vectors.select(
        "flight_id",
        "is_delayed",
        vector_to_array(col("features")).alias("features", metadata=feature_metadata),
        lit(encoder.max_levels).alias("max_levels"),
    )
