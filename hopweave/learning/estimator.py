"""A ``pyspark.ml`` estimator for the classifier, for use with Spark's model selection tools."""

from collections import deque
from dataclasses import replace

from pyspark import ml
from pyspark.ml.param.shared import HasMaxIter, HasStepSize
from pyspark.sql import DataFrame

from hopweave.learning.progress import Epoch, Position, Progress, Trainer
from hopweave.learning.synchronous import SynchronousTrainer
from hopweave.model import Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import build_model_inputs
from hopweave.operators.scoring import probabilities
from hopweave.operators.skew import disable_broadcast
from hopweave.storage import ScratchFolder


class NodeClassificationModel(ml.Model):
    """Adds a ``prob`` column to a vertex DataFrame, using the subgraph induced by its vertices."""

    def __init__(self, graph: Graph, model: Model, history: tuple[Epoch, ...] = ()):
        super().__init__()
        self.graph = graph
        self.model = model
        self.history = history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        join_key = self.graph.vertex_key
        inputs = build_model_inputs(
            self.model, self.graph.with_vertices(dataset.select(*join_key, "features"))
        )
        scores_df = probabilities(inputs.select(*join_key, "h"), self.model.weights)
        return dataset.join(disable_broadcast(scores_df), join_key)


class NodeClassifier(ml.Estimator, HasMaxIter, HasStepSize):
    """Fits a model on a vertex DataFrame, using the subgraph induced by its vertices.

    The params ``maxIter`` and ``stepSize`` override the trainer's epochs and learning rate.
    """

    def __init__(
        self, graph: Graph, start: Model, trainer: Trainer = SynchronousTrainer()
    ):
        super().__init__()
        self.graph = graph
        self.start = start
        self.trainer = trainer
        self._setDefault(maxIter=trainer.epochs, stepSize=trainer.learning_rate)

    def _fit(self, dataset: DataFrame) -> NodeClassificationModel:
        trainer = replace(
            self.trainer, epochs=self.getMaxIter(), learning_rate=self.getStepSize()
        )
        with ScratchFolder(dataset.sparkSession) as training_dir:
            trainer.prepare(self.graph.with_vertices(dataset), self.start, training_dir)
            initial_state = Progress(self.start.weights)
            end = Position(trainer.epochs)
            (final_state,) = deque(
                trainer.advance(initial_state, training_dir, end), maxlen=1
            )
        trained_model = replace(
            self.start, weights=final_state.weights, settings=trainer.settings()
        )
        return NodeClassificationModel(self.graph, trained_model, final_state.history)
