"""Serialize named NumPy arrays and persist them as a published table so that later runs can load a fitted model."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rallylab.sources.tables import publish, read_published

Arrays = dict[str, np.ndarray]


def pack_arrays(arrays: Arrays) -> bytes:
    np.savez(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def unpack_arrays(payload: bytes) -> Arrays:
    """Deserialize arrays with pickle disabled, so stored bytes cannot execute code."""
    return dict(np.load(io.BytesIO(payload), allow_pickle=False))


def save_model(spark: SparkSession, path: str, model_type: str, arrays: Arrays) -> None:
    """Overwrite the model at ``path``. An interrupted write leaves the previous model intact."""
    publish(
        spark.createDataFrame(
            pa.table({"kind": [model_type], "arrays": [pack_arrays(arrays)]})
        ),
        path,
    )


def load_model(spark: SparkSession, path: str, model_type: str) -> Arrays:
    row = read_published(spark, path).first()
    if row.kind != model_type:
        raise ValueError(f"{path} holds a {row.kind} model, not a {model_type} model.")
    return unpack_arrays(row.arrays)
