"""Experiments that compare training runs. Runs on the same vertices share each data pass."""

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.errors import EmptyGraphError
from hopweave.learning.blocks import (
    Block,
    Blocks,
    evaluate,
    compute_metric_totals,
    pack_blocks,
    compute_pooled_metrics,
    temporary_blocks,
)
from hopweave.learning.per_graph import PerGraphTrainer
from hopweave.learning.progress import Epoch, Position, Progress
from hopweave.learning.synchronous import SynchronousTrainer
from hopweave.model import Model
from hopweave.operators.batching import Batching, count_batches
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import (
    neighbor_mean_with_bias,
    build_model_inputs,
    layer_inputs,
    neighbor_mean,
)
from hopweave.operators.skew import disable_broadcast
from hopweave.operators.totals import Totals

# Values of the ``part`` column when blocks include both training and validation vertices.
TRAIN, VALIDATION = 0, 1


class Trial(NamedTuple):
    """Model weights and their validation metrics."""

    weights: np.ndarray
    val_loss: float
    val_accuracy: float


def train_with_early_stopping(
    graphs: Graph,
    start_model: Model,
    trainer: SynchronousTrainer,
    min_improvement: float,
) -> list[Trial]:
    """Return one trial per epoch, stopping once validation loss improves by < ``min_improvement``.

    As in the sweep and ablation below, ``graphs`` must contain the ``train`` and ``val`` splits.
    """
    graphs, trials = graphs.stored(), []
    rates = np.full((1, 1, 1), trainer.learning_rate)
    epoch_iter = _run_gradient_descent(
        graphs,
        build_model_inputs(start_model, graphs),
        [start_model.weights],
        rates,
        trainer.batching,
    )
    with closing(epoch_iter):
        for (trial,) in islice(epoch_iter, trainer.epochs):
            trials.append(trial)
            if (
                len(trials) > 1
                and not trials[-2].val_loss - trial.val_loss >= min_improvement
            ):
                break
    return trials


def sweep_learning_rates(
    graphs: Graph,
    start_model: Model,
    trainer: SynchronousTrainer,
    learning_rates: Sequence[float],
) -> list[Trial]:
    """Train a separate model for each learning rate and return the final trial of each."""
    graphs = graphs.stored()
    initial_weights = [start_model.weights] * len(learning_rates)
    rates = np.reshape(learning_rates, (-1, 1, 1))
    return _train_for_epochs(
        graphs, build_model_inputs(start_model, graphs), initial_weights, rates, trainer
    )


def ablate_neighbors(
    graphs: Graph, start_model: Model, trainer: SynchronousTrainer
) -> dict[str, Trial]:
    """Compare models trained with no edges, directed edges and undirected edges.

    Each vertex's input concatenates three segments: its own input, its directed neighbor mean and
    its undirected neighbor mean. Each run's weights for masked segments are frozen at zero.
    """
    start_model.require_fit(graphs.widths)
    graphs = graphs.stored()
    undirected_df = neighbor_mean(graphs.undirected()).select(
        *graphs.vertex_key, neighbor_mean_with_bias().alias("undirected")
    )
    inputs = layer_inputs(graphs).join(
        disable_broadcast(undirected_df), graphs.vertex_key
    )
    inputs = inputs.withColumn("h", F.concat("h", "undirected"))

    segment_masks = {"none": (1, 0, 0), "directed": (1, 1, 0), "undirected": (1, 0, 1)}
    self_weights, neighbor_weights = np.split(start_model.weights, 2)
    masks = np.repeat(list(segment_masks.values()), len(self_weights), axis=1)[
        :, :, np.newaxis
    ]
    initial_weights = masks * np.vstack(
        [self_weights, neighbor_weights, neighbor_weights]
    )
    trials = _train_for_epochs(
        graphs, inputs, initial_weights, masks * trainer.learning_rate, trainer
    )

    def to_two_bias_layout(trial: Trial) -> Trial:
        self_weights, directed_weights, undirected_weights = np.split(trial.weights, 3)
        return trial._replace(
            weights=np.vstack([self_weights, directed_weights + undirected_weights])
        )

    return dict(zip(segment_masks, map(to_two_bias_layout, trials), strict=True))


def compare_update_rules(
    graphs: Graph,
    start_model: Model,
    synchronous: SynchronousTrainer,
    per_graph: PerGraphTrainer,
) -> dict[str, list[Epoch]]:
    """Return each update rule's micro-averaged metrics and training time after every epoch.

    Both rules minimize the exact loss on the same collection. Because node ids are local to each
    graph, the synchronous rule derives its batch count from the vertex count and the batch size.
    """
    epochs: dict[str, list[tuple[np.ndarray, float]]] = {
        "synchronous": [],
        "per_graph": [],
    }
    with per_graph.arrange(graphs, start_model) as collection:
        end = Position(per_graph.epochs)
        for progress in per_graph.advance_on(
            collection, Progress(start_model.weights), end
        ):
            if not progress.open_epoch.steps:
                epochs["per_graph"].append(
                    (progress.weights, progress.history[-1].seconds)
                )

        weights = start_model.weights
        batch_count = math.ceil(
            collection.vertex_count / synchronous.batching.batch_size
        )
        for _ in range(synchronous.epochs):
            start_time = time.perf_counter()
            totals = collection.blocks.total(
                partial(_compute_exact_gradient, weights=weights)
            )
            weights = (
                weights - synchronous.learning_rate * totals["gradient"] / batch_count
            )
            epochs["synchronous"].append((weights, time.perf_counter() - start_time))

        histories = {}
        for rule, snapshots in epochs.items():
            metrics = evaluate(collection.blocks, [weights for weights, _ in snapshots])
            histories[rule] = [
                Epoch(*pair, seconds) for pair, (_, seconds) in zip(metrics, snapshots)
            ]
        return histories


def gradients_or_quality(
    block: Block, candidates: np.ndarray, guarded: bool = True
) -> Totals:
    """Compute each candidate's gradient for a training block, or its metric totals otherwise."""
    if block.part != TRAIN:
        return compute_metric_totals(block, candidates)
    return {
        "gradients": [block.cells(weights).gradient(guarded) for weights in candidates]
    }


def _compute_exact_gradient(block: Block, weights: np.ndarray) -> Totals:
    return {"gradient": block.cells(weights).gradient(guarded=False)}


def _train_for_epochs(
    graphs: Graph,
    inputs: DataFrame,
    initial_weights: Sequence[np.ndarray],
    rates: np.ndarray,
    trainer: SynchronousTrainer,
) -> list[Trial]:
    """Train several models synchronously and validate only their final weights."""
    with _prepare_training_data(graphs, inputs, trainer.batching) as (
        blocks,
        batch_count,
    ):
        train_blocks, val_blocks = (
            Blocks(blocks.packed.filter(F.col("part") == part))
            for part in (TRAIN, VALIDATION)
        )
        candidates = np.stack(initial_weights)
        for _ in range(trainer.epochs):
            all_equal = (candidates == candidates[0]).all()
            distinct_candidates = candidates[:1] if all_equal else candidates
            totals = train_blocks.total(
                partial(gradients_or_quality, candidates=distinct_candidates)
            )
            candidates = candidates - rates * totals["gradients"] / batch_count
        metrics = evaluate(val_blocks, candidates)
    return [Trial(weights, *pair) for weights, pair in zip(candidates, metrics)]


def _run_gradient_descent(
    graphs: Graph,
    inputs: DataFrame,
    initial_weights: Sequence[np.ndarray],
    rates: np.ndarray,
    batching: Batching,
) -> Iterator[list[Trial]]:
    """Train several models synchronously and indefinitely, yielding their trials after each epoch.

    A single pass both validates the latest update and computes the gradient for the next.
    """
    with _prepare_training_data(graphs, inputs, batching) as (blocks, batch_count):
        candidates = np.stack(initial_weights)
        totals = blocks.total(partial(gradients_or_quality, candidates=candidates))
        while True:
            candidates = candidates - rates * totals["gradients"] / batch_count
            totals = blocks.total(partial(gradients_or_quality, candidates=candidates))
            yield [
                Trial(weights, *pair)
                for weights, pair in zip(candidates, compute_pooled_metrics(totals))
            ]


@contextmanager
def _prepare_training_data(
    graphs: Graph, inputs: DataFrame, batching: Batching
) -> Iterator[tuple[Blocks, int]]:
    """Yield the blocks for both splits and the batch count. Raise if either split is empty."""
    batch_count = count_batches(graphs.vertices.filter("split = 'train'"), batching)
    if batch_count == 0:
        raise EmptyGraphError(
            "there is no training vertex with valid features and labels"
        )
    part = F.when(F.col("split") == "train", TRAIN).otherwise(VALIDATION)
    if graphs.vertices.filter(part == VALIDATION).isEmpty():
        raise EmptyGraphError(
            "there is no validation vertex with valid features and labels"
        )
    with temporary_blocks(pack_blocks(inputs, part)) as blocks:
        yield blocks, batch_count
