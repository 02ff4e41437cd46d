"""Model persistence, as rows of a weight table or as a folder with one model and its settings."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hopweave.errors import ModelError
from hopweave.model import Layout, Model
from hopweave.operators.gradients import matrix_to_arrow
from hopweave.sources.tables import SCHEMAS
from hopweave.storage import Location


def read_weights(
    weights_df: DataFrame, name: str, shape: tuple[int, int]
) -> np.ndarray:
    """Read and validate a model's weight matrix, collecting at most ``shape[0] + 1`` rows."""
    rows = (
        weights_df.filter(F.col("model_name") == name).orderBy("i").take(shape[0] + 1)
    )
    if not rows:
        raise ModelError(f"there is no stored model {name!r}")
    return _rows_to_matrix(name, rows, shape)


def iter_model_weights(
    weights_df: DataFrame, shape: tuple[int, int]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(name, weights)`` for models with ``shape[0]`` rows, one partition at a time."""
    matching_models_df = (
        weights_df.groupBy("model_name").count().filter(F.col("count") == shape[0])
    )
    sorted_df = weights_df.join(matching_models_df, "model_name", "left_semi").orderBy(
        "model_name", "i"
    )
    for name, rows in groupby(
        sorted_df.toLocalIterator(), key=lambda row: row.model_name
    ):
        yield name, _rows_to_matrix(name, list(rows), shape)


def _rows_to_matrix(
    name: str, rows: Sequence[Row], shape: tuple[int, int]
) -> np.ndarray:
    num_inputs, num_labels = shape
    if [(row.i, len(row.w or ())) for row in rows] != [
        (i, num_labels) for i in range(num_inputs)
    ]:
        raise ModelError(
            f"model {name!r} does not have the shape {shape} that the inputs need"
        )
    weights = np.array([row.w for row in rows], dtype=np.float64)
    if not np.isfinite(weights).all():
        raise ModelError(f"model {name!r} has weights that are not finite")
    return weights


def save_model(model: Model, folder: Location, name: str = "trained") -> None:
    """Write the ``weights`` table, followed by the metadata in ``model.json``.

    The metadata is cleared first, so an interrupted save cannot be mistaken for a complete model.
    """
    (folder / "model.json").write_json(None)
    weights_df = folder.spark.createDataFrame(
        matrix_to_arrow(model.weights, "w")
    ).coalesce(1)
    (folder / "weights").write_table(
        weights_df.select(F.lit(name).alias("model_name"), "i", "w")
    )
    (folder / "model.json").write_json(
        {
            "name": name,
            "shape": model.weights.shape,
            "layout": model.layout,
            "undirected": model.undirected,
            "settings": dict(model.settings),
        }
    )


def has_model(folder: Location) -> bool:
    """Return whether the folder contains a completely saved model."""
    return (folder / "model.json").read_json() is not None


def load_model(folder: Location) -> Model:
    """Load a model written by ``save_model``."""
    metadata = (folder / "model.json").read_json()
    if metadata is None:
        raise ModelError(f"there is no complete model in {folder.path}")
    weights_df = (folder / "weights").read_table(SCHEMAS["model_weights"])
    weights = read_weights(weights_df, metadata["name"], tuple(metadata["shape"]))
    return Model(
        weights,
        Layout(metadata["layout"]),
        metadata["undirected"],
        metadata["settings"],
    )
