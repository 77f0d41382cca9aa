"""Save and load models with the category dictionaries and scaling used in training."""

from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from blocktime.models.training import DelayModel
from blocktime.operators.categories import CategoryDictionary
from blocktime.operators.features import FeatureEncoder, FeatureSet
from blocktime.sources import files
from blocktime.sources.tables import Table


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written model exists under ``path``."""
    return Table(spark, path).exists()


def save_model(spark: SparkSession, model: DelayModel, path: str) -> None:
    """Save the model as a new version under ``path``, visible only once fully written."""
    Table(spark, path).replace_with(partial(_write_model, spark, model))


def _write_model(spark: SparkSession, model: DelayModel, folder: str) -> None:
    encoder = model.encoder
    encoder.dictionary.levels.write.parquet(f"{folder}/levels")
    if model.classifier is not None:
        PipelineModel([model.classifier]).save(f"{folder}/classifier")
    metadata = {
        "feature_set": asdict(encoder.feature_set),
        "extremes": encoder.extremes,
    }
    files.write_json(spark, f"{folder}/encoder.json", metadata)


def load_model(spark: SparkSession, path: str) -> DelayModel:
    """Load the latest model version under ``path``."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"No model has been stored at {path}")
    [folder] = Table(spark, path).folders()
    metadata = files.read_json(spark, f"{folder}/encoder.json")
    feature_set = FeatureSet(**metadata["feature_set"])
    levels = spark.read.parquet(f"{folder}/levels")
    dictionary = CategoryDictionary.from_levels(levels, feature_set.categories)
    encoder = FeatureEncoder(feature_set, dictionary, metadata["extremes"])
    if not files.exists(spark, f"{folder}/classifier"):
        return DelayModel(encoder, None)
    return DelayModel(encoder, PipelineModel.load(f"{folder}/classifier").stages[0])
