"""Per-graph training: one gradient step on each graph's mean loss, in ascending graph id order.

Steps are sequential, so work is parallelized within each step. Each graph's blocks are stored in
their own partition directory, and its step is a single distributed sum over that directory.
"""

import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopweave.errors import ResumeError
from hopweave.learning.blocks import (
    FILE_OPTIONS,
    BLOCK_SCHEMA,
    Blocks,
    measure_exactly,
    pack_blocks,
)
from hopweave.learning.progress import Epoch, OpenEpoch, Position, Progress, Trainer
from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import build_model_inputs
from hopweave.operators.skew import find_hot_keys, salted_lookup_join
from hopweave.session import get_shuffle_partitions
from hopweave.storage import Location, ScratchFolder

GRAPH_SIZE_SCHEMA = "graph_id bigint, vertex_count bigint"

# Each cached table slows down query planning for every job, so limit the number of cached graphs.
MAX_CACHED_GRAPHS = 64

# Maximum number of graph ids collected to the driver at a time.
GRAPHS_PER_PAGE = 10_000


class Step(NamedTuple):
    """One graph's training step, with its pre-update loss and accuracy (None if it is empty)."""

    graph_id: int
    vertex_count: int
    loss: float | None
    accuracy: float | None


class GraphCollection(ExitStack):
    """A packed collection of graphs. As a context manager, it unpersists cached blocks on exit."""

    def __init__(self, folder: Location):
        super().__init__()
        self._folder = folder
        self._sizes = (folder / "sizes").read_table(GRAPH_SIZE_SCHEMA)
        self._cached: dict[int, Blocks] = {}
        total, self.last_graph = self._sizes.agg(
            F.sum("vertex_count"), F.max("graph_id")
        ).first()
        self.vertex_count = total or 0

    @cached_property
    def blocks(self) -> Blocks:
        """The blocks of all graphs."""
        return Blocks((self._folder / "blocks").read_table(BLOCK_SCHEMA))

    def blocks_of(self, graph_id: int) -> Blocks:
        """Return one graph's blocks without listing or reading any other partition."""
        if graph_id in self._cached:
            return self._cached[graph_id]
        blocks = Blocks(
            (self._folder / "blocks" / f"part={graph_id}").read_table(BLOCK_SCHEMA)
        )
        if len(self._cached) < MAX_CACHED_GRAPHS:
            self._cached[graph_id] = self.enter_context(blocks.cached())
        return blocks

    def sizes(self, after: int | None = None) -> Iterator[tuple[int, int]]:
        """Yield (graph id, vertex count) for each graph with an id above ``after``, in id order."""
        while after != self.last_graph:
            remaining_df = (
                self._sizes
                if after is None
                else self._sizes.filter(F.col("graph_id") > after)
            )
            page = remaining_df.orderBy("graph_id").take(GRAPHS_PER_PAGE)
            if not page:
                raise ResumeError(
                    f"the training set has no graph after {after}; start anew"
                )
            yield from page
            after = page[-1].graph_id


@dataclass(frozen=True)
class PerGraphTrainer(Trainer):
    """Trains on one graph per step. Epoch loss and accuracy are unweighted means over the graphs.

    Each graph is written as one file per ``task_vertices`` vertices, up to one file per shuffle
    partition, and is processed by that many tasks. This affects performance only, not the result.
    """

    epochs: int = 10
    learning_rate: float = 20.0
    task_vertices: int = 1024

    def settings(self) -> dict[str, Any]:
        return {
            "trainer": "per_graph",
            "epochs": self.epochs,
            "learning_rate": self.learning_rate,
        }

    def prepare(self, graph: Graph, model: Model, training_set: Location) -> None:
        graph = graph.stored()
        sizes_df = graph.vertices.groupBy("graph_id").agg(
            F.count("*").alias("vertex_count")
        )
        sizes_df = (training_set / "sizes").write_table(
            sizes_df.to(StructType.fromDDL(GRAPH_SIZE_SCHEMA))
        )
        (hot_keys,) = find_hot_keys(graph.vertices, ["graph_id"])
        inputs = salted_lookup_join(
            build_model_inputs(model, graph), sizes_df, ["graph_id"], hot=hot_keys
        )
        salt = F.pmod(
            F.xxhash64("id"), F.ceil(F.col("vertex_count") / self.task_vertices)
        )
        repartitioned_df = inputs.repartition(
            get_shuffle_partitions(training_set.spark), "graph_id", salt
        )
        packed_df = pack_blocks(
            repartitioned_df.sortWithinPartitions("graph_id"), part=F.col("graph_id")
        )
        writer = packed_df.write.options(**FILE_OPTIONS).partitionBy("part")
        writer.parquet((training_set / "blocks").path)

    @contextmanager
    def arrange(self, graph: Graph, model: Model) -> Iterator[GraphCollection]:
        """Prepare and open a temporary collection that exists only inside the context."""
        with ScratchFolder(graph.vertices.sparkSession) as temp_dir:
            self.prepare(graph, model, temp_dir)
            with GraphCollection(temp_dir) as collection:
                yield collection

    def advance(
        self, progress: Progress, training_set: Location, until: Position
    ) -> Iterator[Progress]:
        with GraphCollection(training_set) as collection:
            yield from self.advance_on(collection, progress, until)

    def advance_on(
        self, collection: GraphCollection, progress: Progress, until: Position
    ) -> Iterator[Progress]:
        """Train like ``advance``, but on a collection that is already open."""
        progress = progress.on_vertices(collection.vertex_count)
        while progress.position < until:
            for graph_id, vertex_count in collection.sizes(
                progress.open_epoch.last_graph
            ):
                start_time = time.perf_counter()
                weights, step = self.step(
                    collection, graph_id, vertex_count, progress.weights
                )
                seconds = time.perf_counter() - start_time
                progress = _record_step(
                    progress, weights, step, seconds, collection.last_graph
                )
                yield progress
                if progress.position >= until:
                    return

    def step(
        self,
        collection: GraphCollection,
        graph_id: int,
        vertex_count: int,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, Step]:
        """Take one gradient step on a graph and return the updated weights and step metrics."""
        totals = collection.blocks_of(graph_id).total(
            partial(measure_exactly, weights=weights)
        )
        if totals.get("vertices") != vertex_count:
            raise ResumeError(
                f"the training set has lost vertices of graph {graph_id}; start anew"
            )
        cell_count = vertex_count * weights.shape[1]
        step = Step(graph_id, vertex_count, *(totals["metrics"] / cell_count).tolist())
        return weights - self.learning_rate * totals["gradient"] / cell_count, step


def _record_step(
    progress: Progress,
    weights: np.ndarray,
    step: Step,
    seconds: float,
    last_graph_id: int,
) -> Progress:
    """Add a step to the current epoch's running totals, finalizing the epoch after the last graph."""
    previous_totals = progress.open_epoch
    totals = OpenEpoch(
        previous_totals.steps + 1,
        previous_totals.loss + step.loss,
        previous_totals.accuracy + step.accuracy,
        previous_totals.seconds + seconds,
        step.graph_id,
    )
    if step.graph_id != last_graph_id:
        return replace(progress, weights=weights, open_epoch=totals)
    epoch = Epoch(
        totals.loss / totals.steps, totals.accuracy / totals.steps, totals.seconds
    )
    return progress.after_epoch(weights, epoch)
