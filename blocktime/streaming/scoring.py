"""Streaming inference on upcoming flights."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.models import timetable
from blocktime.models.store import has_model, load_model, save_model
from blocktime.operators import verdicts
from blocktime.sources.datasets import read_flights
from blocktime.sources.output import Output
from blocktime.streaming.runner import read_stream, run_stream

SCORED_TIMETABLE_SCHEMA = (
    "schedule_id bigint, status string, score double, alert boolean"
)


def stream_score_upcoming(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming timetable rows, setting ``alert`` if the delay probability is at least 0.55.

    The first run trains a model on historical flights and saves it next to the checkpoint. Later
    runs load that model, so a restart does not change the scores.
    """
    out = Output(spark, output)
    upcoming_flights = read_stream(spark, source, "upcoming_flights")
    model_path = out.path("model")
    if not has_model(spark, model_path):
        save_model(
            spark, timetable.train_on_history(read_flights(spark, source)), model_path
        )
    model = load_model(spark, model_path)
    table = out.table("scored_timetable", SCORED_TIMETABLE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert = verdicts.predict_at_threshold(verdicts.FINAL_THRESHOLD_PERCENT) == 1
        table.append(
            timetable.score_timetable(model, batch_df).withColumn("alert", alert),
            batch_id,
        )

    run_stream(upcoming_flights, write_batch, out, interval)
    return table.read()
