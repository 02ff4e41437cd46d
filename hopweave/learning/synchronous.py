"""Synchronous training: one update per epoch, using the mean of the batch gradients."""

import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.learning.blocks import (
    FILE_OPTIONS,
    BLOCK_SCHEMA,
    Block,
    Blocks,
    pack_blocks,
)
from hopweave.learning.progress import Epoch, Position, Progress, Trainer
from hopweave.model import Model
from hopweave.operators.batching import (
    Batching,
    assign_batches,
    attach_batches,
    with_batch_size,
)
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import build_model_inputs
from hopweave.operators.totals import Totals
from hopweave.storage import Location


@dataclass(frozen=True)
class SynchronousTrainer(Trainer):
    """Trainer that applies the mean batch gradient once per epoch.

    An epoch's loss and accuracy are means of the per-batch means, computed before the update.

    Vertices are never shuffled by batch. The mean gradient is the global sum divided by the number
    of batches, and a mean of batch means weights each vertex by ``1 / batch_size``.
    """

    epochs: int = 10
    learning_rate: float = 0.001
    batching: Batching = Batching()

    def settings(self) -> dict[str, Any]:
        return {"trainer": "synchronous", **asdict(self)}

    def prepare(self, graph: Graph, model: Model, training_set: Location) -> None:
        if graph.keys:
            raise ConfigurationError(
                "batches go by id, so synchronous training needs one graph"
            )
        graph = graph.stored()
        ids = graph.vertices.select("id")
        assignment = with_batch_size(
            assign_batches(ids, self.batching), graph.vertex_tasks()
        )
        batched = attach_batches(build_model_inputs(model, graph), assignment)
        training_set.write_table(
            pack_blocks(batched, share=1 / F.col("batch_size")), **FILE_OPTIONS
        )

    def advance(
        self, progress: Progress, training_set: Location, until: Position
    ) -> Iterator[Progress]:
        with Blocks(training_set.read_table(BLOCK_SCHEMA)).cached() as blocks:
            while progress.position < until:
                start_time = time.perf_counter()
                totals = blocks.total(
                    partial(_compute_block_totals, weights=progress.weights)
                )
                progress = progress.on_vertices(int(totals.get("vertices", 0)))
                batch_count = np.rint(totals["shares"])
                weights = (
                    progress.weights
                    - self.learning_rate * totals["gradient"] / batch_count
                )
                loss, accuracy = (totals["metrics"] / batch_count).tolist()
                epoch = Epoch(loss, accuracy, time.perf_counter() - start_time)
                progress = progress.after_epoch(weights, epoch)
                yield progress


def _compute_block_totals(block: Block, weights: np.ndarray) -> Totals:
    cells = block.cells(weights)
    vertex_metrics = np.stack([cells.loss().mean(axis=1), cells.correct.mean(axis=1)])
    return {
        "gradient": cells.gradient(),
        "metrics": vertex_metrics @ block.shares,
        "shares": block.shares.sum(),
        "vertices": len(block.shares),
    }
