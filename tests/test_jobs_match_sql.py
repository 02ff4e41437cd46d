"""Compare each SQL-expressible job with its reference query on sample and edge-case data."""

import pytest

from hopweave.plans import (
    batches,
    batches_sql,
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    graphs,
    graphs_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.support.compare import assert_tables_equal, run_sql

SQL_BY_JOB = {
    files.read_graph_documents: files_sql.DOCUMENT_STATUSES,
    files.read_graph_nodes: files_sql.DOCUMENT_NODES,
    files.read_graph_links: files_sql.DOCUMENT_LINKS,
    files.read_class_maps: files_sql.CLASS_MAP_ENTRIES,
    files.read_feature_text: files_sql.FEATURE_LINES,
    files.read_id_maps: files_sql.ID_MAP_ENTRIES,
    files.write_feature_text: files_sql.EXPORTED_FEATURES,
    files.prepare_split_graphs: files_sql.PREPARED_VERTICES,
    graphs.select_splits: graphs_sql.SPLIT_MEMBERS,
    graphs.assemble_vertices: graphs_sql.SPLIT_VERTICES,
    graphs.validate_vertex_inputs: graphs_sql.INPUT_PROBLEMS,
    graphs.links_touching_split: graphs_sql.INCIDENT_LINKS,
    graphs.induced_subgraphs: graphs_sql.SPLIT_EDGES,
    graphs.shared_held_out_edges: graphs_sql.SHARED_HELD_OUT_EDGES,
    graphs.merge_parallel_edges: graphs_sql.MERGED_EDGES,
    graphs.reverse_edges: graphs_sql.REVERSED_LINKS,
    graphs.symmetrize_edges: graphs_sql.SYMMETRIC_EDGES,
    graphs.reciprocal_edges: graphs_sql.RECIPROCAL_EDGES,
    graphs.edge_triplets: graphs_sql.EDGE_TRIPLETS,
    graphs.store_graph_collection: graphs_sql.COLLECTION_CONTENTS,
    batches.assign_buckets: batches_sql.NODE_BUCKETS,
    batches.assign_batches: batches_sql.BATCH_ASSIGNMENT,
    batches.attach_batches: batches_sql.BATCHED_INPUTS,
    batches.stack_batches: batches_sql.STACKED_BATCHES,
    scores.linear_scores: scores_sql.LINEAR_SCORES,
    scores.score_nodes: scores_sql.SPLIT_PROBABILITIES,
    scores.score_collection_nodes: scores_sql.COLLECTION_PROBABILITIES,
    scores.predict_labels: scores_sql.TEST_PREDICTIONS,
    scores.score_unlabeled_nodes: scores_sql.UNLABELED_PREDICTIONS,
    scores.cell_loss: scores_sql.CELL_LOSSES,
    scores.cell_error: scores_sql.CELL_ERRORS,
    steps.init_weights: steps_sql.INITIAL_WEIGHTS,
    steps.batch_gradients: steps_sql.BATCH_GRADIENTS,
    steps.mean_gradient: steps_sql.MEAN_GRADIENT,
    steps.update_weights: steps_sql.UPDATED_WEIGHTS,
    evaluation.batch_metrics: evaluation_sql.BATCH_METRICS,
    evaluation.evaluate_splits: evaluation_sql.SPLIT_METRICS,
    evaluation.graph_metrics: evaluation_sql.GRAPH_METRICS,
    evaluation.compare_stored_models: evaluation_sql.MODEL_RANKING,
    evaluation.label_confusion: evaluation_sql.LABEL_CONFUSION,
    evaluation.label_ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.feature_importance: evaluation_sql.FEATURE_ABLATION_LOSSES,
    evaluation.worst_scored_vertices: evaluation_sql.TOP_LOSS_VERTICES,
    profiles.link_profile: profiles_sql.LINK_PROFILE,
    profiles.cross_split_links: profiles_sql.LINKS_BETWEEN_CLASSES,
    profiles.degree_distribution: profiles_sql.DEGREE_DISTRIBUTION,
    profiles.label_edge_agreement: profiles_sql.LABEL_AGREEMENT,
    updates.upsert_node_features: updates_sql.MERGED_FEATURES,
    updates.rescore_changed_nodes: updates_sql.REFRESHED_PROBABILITIES,
    streams.stream_graph_files: streams_sql.DOCUMENT_EDGES,
    streams.stream_induced_edges: streams_sql.TIMED_SPLIT_EDGES,
    streams.stream_neighbor_mean: streams_sql.RUNNING_NEIGHBOR_MEANS,
    streams.stream_daily_links: streams_sql.DAILY_LINK_KINDS,
    streams.stream_score_updates: streams_sql.UPDATE_PROBABILITIES,
}

# With an epsilon of 1e-8, a one-ULP error in a probability near 1 changes the loss's eighth decimal.
TOLERANCES = {scores.cell_loss: 1e-7}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, data):
    data_dir, _ = data
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(
        job(spark, data_dir).toArrow(), expected, TOLERANCES.get(job, 1e-9)
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_empty_tables(spark, job, empty_dir):
    assert_tables_equal(
        job(spark, empty_dir).toArrow(), run_sql(SQL_BY_JOB[job], empty_dir)
    )
