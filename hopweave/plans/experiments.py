"""Jobs for hyperparameter tuning, training experiments and model selection."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.dataset import Dataset
from hopweave.errors import EmptyGraphError
from hopweave.functions.hashing import DEFAULT_SEED, fast_uniform
from hopweave.learning import experiments
from hopweave.learning.experiments import Trial
from hopweave.learning.per_graph import PerGraphTrainer
from hopweave.learning.regularized import RegularizedFit
from hopweave.learning.runs import HISTORY
from hopweave.learning.synchronous import SynchronousTrainer
from hopweave.model import Layout, Model
from hopweave.operators.scoring import score_graph
from hopweave.session import create_small_df
from hopweave.sources.models import load_model, save_model
from hopweave.storage import prepare_output_folder

VALIDATION_METRICS_SCHEMA = "val_loss double, val_accuracy double"


def train_until_validation_stalls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trainer: SynchronousTrainer = SynchronousTrainer(epochs=30),
    start: str | None = None,
    min_improvement: float = 0.002,
) -> DataFrame:
    """Train with early stopping on the validation loss. Writes the best epoch's ``model``."""
    dataset = Dataset(spark, data_dir)
    model = dataset.starting_model(start)
    graphs = dataset.split_graphs("train", "val")
    trials = experiments.train_with_early_stopping(
        graphs, model, trainer, min_improvement
    )
    best_index = _best_trial_index(trials)
    best_model = _model_from_trial(
        model, trials[best_index], replace(trainer, epochs=best_index + 1)
    )
    save_model(best_model, prepare_output_folder(spark, output_dir) / "model")
    rows = [
        (epoch, trial.val_loss, trial.val_accuracy)
        for epoch, trial in enumerate(trials)
    ]
    return create_small_df(spark, rows, f"epoch int, {VALIDATION_METRICS_SCHEMA}")


def learning_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learning_rates: Sequence[float] = (0.0003, 0.001, 0.003, 0.01),
    epochs: int = 10,
    start: str | None = None,
) -> DataFrame:
    """Train with several learning rates. Writes the ``model`` with the lowest validation loss."""
    dataset = Dataset(spark, data_dir)
    trainer = SynchronousTrainer(epochs)
    model = dataset.starting_model(start)
    graphs = dataset.split_graphs("train", "val")
    trials = experiments.sweep_learning_rates(graphs, model, trainer, learning_rates)
    best_index = _best_trial_index(trials)
    best_model = _model_from_trial(
        model,
        trials[best_index],
        replace(trainer, learning_rate=learning_rates[best_index]),
    )
    save_model(best_model, prepare_output_folder(spark, output_dir) / "model")
    rows = [
        (index, rate, trial.val_loss, trial.val_accuracy, index == best_index)
        for index, (rate, trial) in enumerate(zip(learning_rates, trials, strict=True))
    ]
    schema = (
        f"trial int, learning_rate double, {VALIDATION_METRICS_SCHEMA}, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def neighbor_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    trainer: SynchronousTrainer = SynchronousTrainer(),
    start: str | None = None,
) -> DataFrame:
    """Measure the graph's contribution by training without edges, directed, and undirected."""
    dataset = Dataset(spark, data_dir)
    model = dataset.starting_model(start)
    graphs = dataset.split_graphs("train", "val")
    trials = experiments.ablate_neighbors(graphs, model, trainer)
    rows = [
        (variant, trial.val_loss, trial.val_accuracy)
        for variant, trial in trials.items()
    ]
    return create_small_df(spark, rows, f"variant string, {VALIDATION_METRICS_SCHEMA}")


def compare_trainers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 10,
    start: str | None = None,
) -> DataFrame:
    """Compare the synchronous and per-graph trainers on the collection, from the same weights.

    Writes ``history``, which also includes each epoch's training time in seconds.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.starting_model(start, Layout.ONE_BIAS)
    trainers = SynchronousTrainer(epochs), PerGraphTrainer(epochs)
    histories = experiments.compare_update_rules(dataset.collection(), model, *trainers)
    rows = [
        (trainer_name, epoch, *epoch_metrics)
        for trainer_name, history in histories.items()
        for epoch, epoch_metrics in enumerate(history)
    ]
    history_df = create_small_df(spark, rows, f"trainer string, {HISTORY}").coalesce(1)
    return (
        (prepare_output_folder(spark, output_dir) / "history")
        .write_table(history_df)
        .drop("seconds")
    )


def learn_node_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fit: RegularizedFit = RegularizedFit(),
) -> DataFrame:
    """Fit a regularized classifier, and score the test graph with the saved ``model``.

    The regularization penalty is tuned on the validation graph, excluding any test vertices.
    """
    dataset = Dataset(spark, data_dir)
    model_path = prepare_output_folder(spark, output_dir) / "model"
    graphs = dataset.split_graphs("train", "val AND test IS NOT TRUE")
    save_model(
        fit.fit(graphs, Layout.TWO_BIAS, is_validation=F.col("split") != "train"),
        model_path,
    )
    return score_graph(dataset.graph("test"), load_model(model_path))


def learn_unseen_graph_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fit: RegularizedFit = RegularizedFit(),
    held_out_graphs: int = 4,
    validation_share: float = 0.1,
) -> DataFrame:
    """Hold out the collection's graphs with the highest ids, train on the rest, and score the holdout.

    The regularization penalty is tuned on a sample of the remaining vertices. Writes ``model``.
    """
    graphs = Dataset(spark, data_dir).collection()
    ids_descending = (
        graphs.vertices.select("graph_id").distinct().orderBy(F.desc("graph_id"))
    )
    graph_ids = [row.graph_id for row in ids_descending.take(held_out_graphs + 1)]
    if len(graph_ids) <= held_out_graphs:
        raise EmptyGraphError(
            f"no training graph remains once {held_out_graphs} are held out"
        )
    is_train_graph = F.col("graph_id") <= graph_ids[-1]
    is_validation = fast_uniform(DEFAULT_SEED, *graphs.vertex_key) < validation_share
    model = fit.fit(graphs.only(is_train_graph), Layout.ONE_BIAS, is_validation)
    save_model(model, prepare_output_folder(spark, output_dir) / "model")
    return score_graph(graphs.only(~is_train_graph), model)


def _best_trial_index(trials: Sequence[Trial]) -> int:
    """Return the index of the first trial with the lowest validation loss. NaN losses rank last."""
    losses = [
        math.inf if math.isnan(trial.val_loss) else trial.val_loss for trial in trials
    ]
    return losses.index(min(losses))


def _model_from_trial(start: Model, trial: Trial, trainer: SynchronousTrainer) -> Model:
    settings = {**trainer.settings(), "val_loss": trial.val_loss}
    return replace(start, weights=trial.weights, settings=settings)
