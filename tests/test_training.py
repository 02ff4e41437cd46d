"""Test the training jobs against a brute-force reference, including stop and restart behavior."""

from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from hopweave.dataset import Dataset
from hopweave.errors import ConfigurationError
from hopweave.learning import blocks
from hopweave.learning.per_graph import PerGraphTrainer
from hopweave.learning.synchronous import SynchronousTrainer
from hopweave.model import Layout
from hopweave.operators.batching import Batching
from hopweave.plans import scores
from tests.support import brute_force
from tests.support.brute_force import (
    run_per_graph_epochs,
    build_split_graph,
    get_model_weights,
)


def history_rows(epochs) -> list[tuple]:
    return [(epoch, loss, accuracy) for epoch, (_, loss, accuracy) in enumerate(epochs)]


def run_collection_epochs(tables, epochs: int = 10) -> list[tuple]:
    initial_weights = get_model_weights(tables, "collection_start")
    return list(
        run_per_graph_epochs(brute_force.collection(tables), initial_weights, epochs)
    )


def get_file_mtimes(folder) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder.path).rglob("*")}


def test_per_graph_step_prunes_partitions_and_uses_multiple_tasks(spark, sample_dir):
    dataset = Dataset(spark, sample_dir.replace("sf0.01", "sf0.1"))
    initial_model = dataset.starting_model(None, Layout.ONE_BIAS)
    with PerGraphTrainer().arrange(dataset.collection(), initial_model) as collection:
        graph_id, vertex_count = max(collection.sizes(), key=lambda size: size[1])
        graph_blocks = collection.blocks_of(graph_id)
        rows_by_task = graph_blocks.total(
            lambda block: {str(TaskContext.get().partitionId()): len(block.inputs)}
        )
        assert len(rows_by_task) > 1 and sum(rows_by_task.values()) == vertex_count
        graph_blocks.packed.unpersist()
        assert all(
            f"/part={graph_id}/" in file
            for file in graph_blocks.packed.select("*").inputFiles()
        )


@pytest.mark.parametrize("trainer", [SynchronousTrainer, PerGraphTrainer])
@pytest.mark.parametrize("settings", [{"epochs": 0}, {"learning_rate": float("nan")}])
def test_trainer_rejects_invalid_hyperparameters(trainer, settings):
    with pytest.raises(ConfigurationError):
        trainer(**settings)
