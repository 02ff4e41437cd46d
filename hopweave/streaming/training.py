"""Online training: run one step on each graph in a collection as soon as that graph is complete.

Graphs are trained in completion order, however late their completion events arrive. The weights are
logged after every step. When an out-of-order event precedes steps that have already run, training
rolls back to the weights at that point and replays the later steps.

A step reads all rows delivered for its graph so far and records their source files. Rows for that
graph in any other file arrived too late for the step and are quarantined.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.errors import ModelError
from hopweave.functions.vectors import feature_validation_error, label_validation_error
from hopweave.learning.per_graph import PerGraphTrainer, Step
from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.skew import salted_lookup_join, prefilter_by_keys
from hopweave.session import create_small_df
from hopweave.sources.graph_store import COLLECTION_TABLES
from hopweave.sources.models import has_model, load_model, save_model
from hopweave.storage import Location, ScratchFolder, materialize
from hopweave.streaming.runner import BatchLog, StreamRunner

FILE_KEYS = ["graph_id", "source", "file"]
FILES_SCHEMA = "graph_id bigint, source string, file string"
REPORT_COLUMNS = ["graph_id", "step", "vertex_count", "loss", "accuracy"]
STEPS_SCHEMA = (
    "graph_id bigint, vertex_count bigint, loss double, accuracy double, "
    "step int, completed_at bigint, taken_in bigint, weights binary"
)
LOG_SCHEMAS = {
    "steps": STEPS_SCHEMA,
    "arrivals": FILES_SCHEMA,
    "trained_files": FILES_SCHEMA,
    "quarantine": f"{FILES_SCHEMA}, entry string, reason string",
}

# Sort key for steps. completed_at is in microseconds, or is a batch ID without completion events.
TRAINING_ORDER = ["completed_at", "graph_id"]

# Number of graphs packed together, which also bounds the weight snapshots held on the driver.
GRAPHS_PER_LOAD = 256


class CompletionPolicy(StrEnum):
    """Determines when a pending graph is considered complete.

    ``ANNOUNCED``: once it appears in ``completed_graphs``. ``QUIET``: once a micro-batch has no new
    rows for it. ``PRESENT``: immediately, which suits a folder that is not being written to.
    """

    ANNOUNCED = "announced"
    QUIET = "quiet"
    PRESENT = "present"


@dataclass(frozen=True)
class OnlineTraining:
    """Trains on a streamed collection, writing ``history``, ``models`` and the ``LOG_SCHEMAS`` logs.

    A graph's loss and accuracy are computed before its step, so they measure performance on unseen
    data. Graphs are ordered by their earliest completion time, then by ID. A graph without vertices
    gets a no-op step. Each model is saved with the ``history`` that produced it. A micro-batch
    depends only on the logs of earlier batches, which makes its replay idempotent.
    """

    data: Dataset
    start: Model
    trainer: PerGraphTrainer
    completion: CompletionPolicy
    runner: StreamRunner

    def run(self) -> DataFrame:
        """Run the stream and return the training step and metrics of each completed graph."""
        events_df = self._describe(*map(self.data.stream, COLLECTION_TABLES))
        if self.completion == CompletionPolicy.ANNOUNCED:
            completions_df = self.data.stream("completed_graphs")
            events_df = events_df.unionByName(completions_df, allowMissingColumns=True)
        elif self.completion == CompletionPolicy.QUIET:
            # Without a heartbeat, no micro-batch would run after the last rows to detect inactivity.
            heartbeat_df = self.data.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            events_df = events_df.unionByName(
                heartbeat_df.select("value"), allowMissingColumns=True
            )
        self.runner.run(events_df, self._handle)
        return self._history().select(REPORT_COLUMNS)

    def _handle(self, events_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(events_df.filter("graph_id IS NOT NULL"))
        records_df = events_df.filter("file IS NOT NULL")
        arrivals_df = self._log("arrivals").append(
            batch_id, records_df.select(FILE_KEYS).distinct()
        )
        self._train(self._completions(events_df, arrivals_df, batch_id), batch_id)

        trained_files_df = self._trained_files(arrivals_df, before=batch_id + 1)
        late_files_df = arrivals_df.join(
            trained_files_df.select("graph_id").distinct(), "graph_id", "left_semi"
        )
        late_files_df = late_files_df.join(
            trained_files_df, FILE_KEYS, "left_anti"
        ).withColumn("late", F.lit("arrived_after_step"))
        flagged_df = salted_lookup_join(
            records_df, late_files_df, FILE_KEYS, "left"
        ).select(*FILE_KEYS, "entry", F.coalesce("late", "problem").alias("reason"))
        self._log("quarantine").append(
            batch_id, flagged_df.filter("reason IS NOT NULL")
        )

    def _completions(
        self, events_df: DataFrame, arrivals_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the ``TRAINING_ORDER`` key of each graph that this micro-batch marks complete."""
        if self.completion == CompletionPolicy.ANNOUNCED:
            completed_at = F.coalesce(F.unix_micros("completed_at"), F.lit(2**63 - 1))
            return (
                events_df.filter("file IS NULL")
                .select(completed_at, "graph_id")
                .toDF(*TRAINING_ORDER)
            )
        if self.completion == CompletionPolicy.QUIET:
            previous_arrivals_df = self._log("arrivals").read(
                range(batch_id - 1, batch_id)
            )
            arrivals_df = previous_arrivals_df.select("graph_id").subtract(
                arrivals_df.select("graph_id")
            )
        return arrivals_df.select(F.lit(batch_id), "graph_id").toDF(*TRAINING_ORDER)

    def _train(self, completions_df: DataFrame, batch_id: int) -> None:
        """Train from the earliest new completion onward, then save the model and the history."""
        history_df = materialize(self._history(range(batch_id)))
        completions_by_graph = (
            history_df.select(TRAINING_ORDER).union(completions_df).groupBy("graph_id")
        )
        schedule_df = materialize(
            completions_by_graph.agg(
                F.min("completed_at").alias("completed_at")
            ).select(TRAINING_ORDER)
        )
        first_new_key = (
            schedule_df.join(history_df, TRAINING_ORDER, "left_anti")
            .orderBy(TRAINING_ORDER)
            .first()
        )
        if first_new_key is None:
            return

        needs_training = F.expr(
            "(completed_at, graph_id) >= ({}L, {}L)".format(*first_new_key)
        )
        last_valid_step = (
            history_df.filter(~needs_training).orderBy(F.desc("step")).first()
        )
        scheduled_graphs = (
            schedule_df.filter(needs_training).orderBy(TRAINING_ORDER).toLocalIterator()
        )
        model = self._take_steps(
            scheduled_graphs, self._model_after(last_valid_step), batch_id
        )

        version_folder = _model_version_path(self.runner.folder, batch_id)
        history_df = (version_folder / "history").write_table(
            self._history().select(REPORT_COLUMNS)
        )
        save_model(model, version_folder)
        (self.runner.folder / "history").write_table(history_df)

    def _take_steps(
        self, scheduled_graphs: Iterable[Row], model: Model, batch_id: int
    ) -> Model:
        """Train on the graphs in chunks of ``GRAPHS_PER_LOAD`` and write the micro-batch's logs."""
        spark = self.data.spark
        with ScratchFolder(spark) as scratch:
            steps_log = BatchLog(scratch / "steps", STEPS_SCHEMA)
            files_log = BatchLog(scratch / "files", FILES_SCHEMA)
            for chunk_id, chunk in enumerate(
                batched(scheduled_graphs, GRAPHS_PER_LOAD)
            ):
                completion_times, graph_ids = zip(*chunk)
                in_chunk = F.col("graph_id").isin(*graph_ids)
                tables = [
                    table.filter(in_chunk) for table in self.data.collection_tables()
                ]
                files_log.append(
                    chunk_id, self._describe(*tables).select(FILE_KEYS).distinct()
                )

                step_results, rows = (
                    self._step_on(self.data.collection_of(*tables), graph_ids, model),
                    [],
                )
                for completed_at, (weights, step) in zip(
                    completion_times, step_results, strict=True
                ):
                    rows.append(
                        (
                            *step,
                            model.settings["steps"],
                            completed_at,
                            batch_id,
                            weights.tobytes(),
                        )
                    )
                    model = self._model(weights, model.settings["steps"] + 1)
                steps_log.append(
                    chunk_id, create_small_df(spark, rows, STEPS_SCHEMA).coalesce(1)
                )
            self._log("steps").append(batch_id, steps_log.read())
            self._log("trained_files").append(batch_id, files_log.read())
        return model

    def _step_on(
        self, graphs: Graph, graph_ids: Sequence[int], model: Model
    ) -> Iterator[tuple[np.ndarray, Step]]:
        """Run one step per graph in the given order, yielding the updated weights and metrics."""
        weights = model.weights
        with self.trainer.arrange(graphs, model) as collection:
            sizes = dict(collection.sizes())
            for graph_id in graph_ids:
                step = Step(graph_id, 0, None, None)
                if size := sizes.get(graph_id):
                    weights, step = self.trainer.step(
                        collection, graph_id, size, weights
                    )
                yield weights, step

    def _history(self, batch_ids: range | None = None) -> DataFrame:
        """Return the latest record for each step, across all micro-batches or the given ones."""
        steps_df = self._log("steps").read(batch_ids).drop("weights")
        latest_df = steps_df.groupBy("step").agg(
            F.max_by(F.struct("*"), "taken_in").alias("last")
        )
        return latest_df.select("last.*")

    def _model_after(self, step: Row | None) -> Model:
        if step is None:
            return self._model(self.start.weights, 0)
        steps_df = self._log("steps").read(range(step.taken_in, step.taken_in + 1))
        weights = np.frombuffer(
            steps_df.filter(F.col("step") == step.step).first().weights
        )
        return self._model(weights.reshape(self.start.weights.shape), step.step + 1)

    def _model(self, weights: np.ndarray, num_steps: int) -> Model:
        settings = {"trainer": "online", "learning_rate": self.trainer.learning_rate}
        return replace(
            self.start, weights=weights, settings=settings | {"steps": num_steps}
        )

    def _describe(self, nodes: DataFrame, edges: DataFrame) -> DataFrame:
        """Return each node's and edge's source file, text ``entry`` and validation ``problem``."""
        widths = self.data.widths
        file_name = F.col("_metadata.file_name")
        validation_error = F.coalesce(
            feature_validation_error(F.col("features"), widths.features),
            label_validation_error(F.col("labels"), widths.labels),
        )
        node_source, edge_source = map(F.lit, COLLECTION_TABLES)
        node_entry = F.col("id").cast("string")
        edge_entry = F.concat_ws(">", "src", "dst")
        nodes = nodes.select(
            "graph_id", node_source, file_name, node_entry, validation_error
        )
        edges = edges.select(
            "graph_id", edge_source, file_name, edge_entry, F.lit(None)
        )
        return nodes.union(edges).toDF(*FILE_KEYS, "entry", "problem")

    def _trained_files(self, graphs_df: DataFrame, before: int) -> DataFrame:
        """Return the files trained on prior to batch ``before``, for at least the given graphs."""
        return prefilter_by_keys(
            self._log("trained_files").read(range(before)), graphs_df.select("graph_id")
        )

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.runner.folder / name, LOG_SCHEMAS[name])


def load_latest_model(folder: Location) -> Model:
    """Load the latest complete model that online training saved in ``folder``."""
    for version in sorted(map(int, (folder / "models").names()), reverse=True):
        if has_model(_model_version_path(folder, version)):
            return load_model(_model_version_path(folder, version))
    raise ModelError(f"there is no complete model in {folder.path}")


def _model_version_path(folder: Location, version: int) -> Location:
    return folder / "models" / str(version)
