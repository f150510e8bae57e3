"""Single-file model serialisation: weights and JSON metadata, with no executable code."""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from creditloom.errors import InputError, ArtifactNotFoundError
from creditloom.sources import files


def write_model(
    spark: SparkSession, path: str, model_type: str, metadata: dict, weights: np.ndarray
) -> None:
    """Write a model to any file system that Spark can access. Fails if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, kind=model_type, description=json.dumps(metadata), weights=weights
    )
    files.write_bytes(spark, path, buffer.getvalue())


def read_model(
    spark: SparkSession, path: str, model_type: str
) -> tuple[dict, np.ndarray]:
    """Return the metadata and weights of a saved model, which must match ``model_type``."""
    if not files.exists(spark, path):
        raise ArtifactNotFoundError(f"No model is saved as {path}.")
    with np.load(
        io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        if archive["kind"].item() != model_type:
            raise InputError(
                f"The model {path} is of the kind {archive['kind']}, not {model_type}."
            )
        return json.loads(archive["description"].item()), archive["weights"]
