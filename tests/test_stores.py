"""Test table, graph and model persistence, and the output, scratch and checkpoint folders."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError, ModelError
from hopweave.model import Layout, Model
from hopweave.operators.graph import Graph
from hopweave.operators.neighbors import layer_inputs
from hopweave.plans import files, graphs, scores, steps, updates, updates_sql
from hopweave.session import create_small_df
from hopweave.sources.graph_store import GraphStore
from hopweave.sources.merged_table import MergedTable
from hopweave.sources.models import load_model, read_weights, save_model
from hopweave.sources.tables import SCHEMAS, read_widths
from hopweave.storage import ScratchFolder, prepare_output_folder, get_checkpoint_folder
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import write_tables


@pytest.fixture
def counters(output) -> MergedTable:
    def merge(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(output, "key bigint, total bigint", merge)


def test_merged_table_commits_are_idempotent(spark, counters):
    assert collect_sorted_rows(counters.read()) == []
    for batch_id in range(18):
        batch_df = create_small_df(
            spark, [(0, 2**batch_id), (batch_id + 1, 1)], counters.schema
        )
        counters.commit(batch_id, batch_df)
        counters.commit(batch_id, batch_df)
    assert collect_sorted_rows(counters.read()) == [
        (0, 2**18 - 1),
        *((key, 1) for key in range(1, 19)),
    ]
    active_parts = {Path(file).parent.name for file in counters.read().inputFiles()}
    assert active_parts == {"7", "15", "16", "17"}
    assert (
        len({Path(part).name for part in counters.superseded_parts()} - active_parts)
        == 14
    )


def test_uncommitted_write_leaves_table_unchanged(spark, counters):
    counters.commit(0, create_small_df(spark, [(1, 1)], counters.schema))
    (counters.folder / "parts/1").write_table(
        create_small_df(spark, [(1, 100)], counters.schema)
    )
    assert collect_sorted_rows(counters.read()) == [(1, 1)]
    counters.commit(1, create_small_df(spark, [(1, 2)], counters.schema))
    assert collect_sorted_rows(counters.read()) == [(1, 3)]


def test_upsert_handles_out_of_order_and_replayed_updates(
    spark, odd, odd_dir, output, tmp_path
):
    newest_first = sorted(
        odd["feature_updates"], key=lambda row: (row[3], row[0]), reverse=True
    )
    for name, batch in {"new": newest_first[:25], "late": newest_first[25:]}.items():
        tables = {"node_features": odd["node_features"], "feature_updates": batch}
        data_dir = write_tables(tmp_path / name, tables)
        merged = updates.upsert_node_features(spark, data_dir, output.path)
    expected = run_sql(updates_sql.MERGED_FEATURES, odd_dir)
    assert_tables_equal(merged.toArrow(), expected, tolerance=0)

    parts = (output / "features/parts").names()
    assert_tables_equal(
        updates.upsert_node_features(spark, odd_dir, output.path).toArrow(), expected
    )
    assert (output / "features/parts").names() == parts
    invalid = [
        row
        for row in odd["feature_updates"]
        if not brute_force.is_valid_feature_vector(row[2])
    ]
    assert spark.read.parquet((output / "quarantine").path).count() == len(invalid)


def test_graph_store_overwrites_on_rerun_and_prunes_partitions(
    spark, sample_dir, odd_dir, output
):
    graphs.store_graph_collection(spark, sample_dir, output.path)
    assert graphs.store_graph_collection(spark, odd_dir, output.path).count() == 9
    for other_graph_file in Path(output.path).glob("*/graph_id=3/*.parquet"):
        other_graph_file.write_text("made unreadable for this test")
    vertices, edges = GraphStore.of_collection(output).read(10)
    assert len(vertices.collect()) == 25
    assert {edge.graph_id for edge in edges.collect()} == {10}


def test_prepared_split_loads_as_graph(spark, odd, odd_dir, output):
    files.prepare_split_graphs(spark, odd_dir, output.path)
    inputs = layer_inputs(Graph(*GraphStore.of_splits(output).read("train")))
    expected = brute_force.build_split_graph(brute_force.parse_raw_tables(odd), "train")
    assert_rows_equal(
        inputs.select("id", "h"), zip(expected.ids, expected.two_bias_inputs().tolist())
    )


def test_invalid_widths_file_raises_instead_of_using_defaults(output):
    (output / "widths.json").write_json({"feature": 3})
    with pytest.raises(ConfigurationError, match="widths.json"):
        read_widths(output)


def test_model_round_trip_is_exact(output):
    weights = np.random.default_rng(3).normal(size=(5, 3))
    save_model(
        Model(weights, Layout.ONE_BIAS, undirected=True, settings={"epochs": 2}), output
    )
    loaded = load_model(output)
    assert loaded.weights.tobytes() == weights.tobytes()
    assert (loaded.layout, loaded.undirected, loaded.settings) == (
        "one_bias",
        True,
        {"epochs": 2},
    )


def test_load_model_rejects_partially_written_model(output):
    save_model(Model(np.ones((4, 1))), output)
    metadata_path = Path(output.path) / "model.json"
    metadata_path.write_bytes(metadata_path.read_bytes()[:20])
    with pytest.raises(ModelError, match="no complete model"):
        load_model(output)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0])],
        [(0, [1.0]), (2, [1.0])],
        [(0, [1.0]), (1, [1.0]), (2, [1.0])],
        [(0, [1.0]), (1, [1.0, 1.0])],
        [(0, [1.0]), (1, [None])],
    ],
)
def test_read_weights_rejects_shape_mismatch(spark, rows):
    weights_df = create_small_df(
        spark, [("m", *row) for row in rows], SCHEMAS["model_weights"]
    )
    with pytest.raises(ModelError, match="'m'"):
        read_weights(weights_df, "m", (2, 1))


def test_scoring_rejects_model_with_incompatible_shape(spark, odd_dir, output):
    save_model(Model(np.ones((6, 2))), output)
    for job, model in [
        (scores.score_nodes, "collection_current"),
        (scores.score_nodes, output.path),
        (scores.score_collection_nodes, "current"),
    ]:
        with pytest.raises(ModelError, match="shape"):
            job(spark, odd_dir, model=model)


def test_update_weights_saves_new_model(spark, odd_dir, output):
    updated_weights = steps.update_weights(
        spark, odd_dir, output.path, new_name="tomorrow"
    )
    saved_model = load_model(output / "models/tomorrow")
    assert_rows_equal(
        updated_weights, brute_force.weight_cells(saved_model.weights), tolerance=0
    )
    stored_weights = spark.read.parquet((output / "models/tomorrow/weights").path)
    assert set(collect_sorted_rows(stored_weights, "model_name")) == {("tomorrow",)}
    with pytest.raises(ModelError, match="already"):
        steps.update_weights(spark, odd_dir, output.path, new_name="tomorrow")


def test_default_output_and_scratch_folders_are_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert prepare_output_folder(spark, None).path.startswith(checkpoint_dir)
    assert prepare_output_folder(spark, None) != prepare_output_folder(spark, None)
    with ScratchFolder(spark) as scratch:
        assert scratch.path.startswith(checkpoint_dir) and scratch.exists()
    assert not scratch.exists()


def test_output_folder_with_unrelated_data_is_rejected(spark, odd_dir):
    before = sorted(Path(odd_dir).rglob("*"))
    with pytest.raises(ConfigurationError, match="holds other data"):
        graphs.split_into_graphs(spark, odd_dir, output_dir=odd_dir)
    assert sorted(Path(odd_dir).rglob("*")) == before


@pytest.fixture
def unconfigured(spark, monkeypatch):
    """Return the Spark session patched to have no checkpoint directory configured."""
    settings = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    return spark


def test_local_session_falls_back_to_warehouse_dir(unconfigured):
    folder = get_checkpoint_folder(unconfigured)
    assert folder.exists()
    assert folder.path.startswith(unconfigured.conf.get("spark.sql.warehouse.dir"))


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_session_requires_checkpoint_dir(unconfigured, monkeypatch, master):
    monkeypatch.setattr(unconfigured.sparkContext, "master", master)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(unconfigured)


def test_release_ignores_folders_not_created_by_application(tmp_path):
    assert not ScratchFolder.release(str(tmp_path)) and tmp_path.exists()
