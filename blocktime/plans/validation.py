"""Jobs for cleaning raw flights and reporting on rejected rows."""

from pyspark.sql import DataFrame, Observation, SparkSession

from blocktime.operators import quality
from blocktime.operators.cleaning import BASELINE, LENIENT, OPERATED, SEASONAL, STRICT
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output


def operated_flights(spark: SparkSession, source: str) -> DataFrame:
    """Filter out cancelled and diverted flights and drop the actual departure data."""
    return OPERATED.clean(read_flights(spark, source))


def clean_strict(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the labelled flights that pass all ten strict rules to ``clean_flights``."""
    out = Output(spark, output)
    counts = Observation()
    flights = read_flights(spark, source).observe(counts, *STRICT.counts())
    clean = out.write("clean_flights", STRICT.clean(flights))
    out.report(**counts.get)
    return clean


def clean_known_delays(spark: SparkSession, source: str) -> DataFrame:
    """Label the strictly cleaned flights with a known arrival delay, so no label is imputed."""
    return STRICT.with_known_delay().clean(read_flights(spark, source))


def clean_baseline(spark: SparkSession, source: str) -> DataFrame:
    """Label flights with a plausible departure time, distance, duration and top speed."""
    return BASELINE.clean(read_flights(spark, source))


def clean_lenient(spark: SparkSession, source: str) -> DataFrame:
    """Label flights with a plausible departure time, distance and duration, ignoring speed."""
    return LENIENT.clean(read_flights(spark, source))


def clean_seasonal(spark: SparkSession, source: str) -> DataFrame:
    """Label all complete operated flights and add their month, weekday and route."""
    return SEASONAL.clean(read_flights(spark, source))


def validation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the flights that each strict rule rejects, independently and in sequence."""
    return quality.validation_funnel(read_flights(spark, source))


def rejected_flights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine the flights rejected by strict cleaning, unchanged, with their failed rules."""
    rejected = STRICT.rejected(read_flights(spark, source))
    quarantined = Output(spark, output).write("rejected_flights", rejected)
    return quarantined.select("flight_id", "failed_rules")


def cleaning_profile_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the four cleaning profiles by retained flight count and delay rate."""
    return quality.compare_profiles(read_flights(spark, source))


def missing_delay_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure how the default label for missing delays affects each airline's delay rate."""
    return quality.audit_missing_delays(read_flights(spark, source))


def quality_by_airline_month(spark: SparkSession, source: str) -> DataFrame:
    """Count non-operated, invalid and clean flights by airline and month."""
    return quality.quality_by_airline_month(read_flights(spark, source))
