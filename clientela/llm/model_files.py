"""Save and load trained models so they can be reused across runs."""

import io
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from clientela.llm.languages import LanguageModel
from clientela.llm.quality import QualityModel
from clientela.sources.control import literal_table

_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (QualityModel, LanguageModel)
}


def save_model(
    spark: SparkSession, model: QualityModel | LanguageModel, path: str
) -> None:
    """Save the model to a new directory at ``path``, on any file system that Spark can write to."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **asdict(model))
    literal_table(
        spark, [(type(model).__name__, buffer.getvalue())], "kind string, arrays binary"
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> QualityModel | LanguageModel:
    """Load the model that ``save_model`` wrote to ``path``."""
    class_name, npz_bytes = spark.read.parquet(path).first()
    return _MODEL_CLASSES[class_name](**np.load(io.BytesIO(npz_bytes)))
