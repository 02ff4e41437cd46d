"""Test properties that only matter at scale: partition balance under skew and query plan shape."""

import re

import pytest
from pyspark.sql import functions as F

from hopweave.operators import skew
from hopweave.operators.batching import Batching, assign_batches, count_batches
from hopweave.operators.graph import Graph
from hopweave.plans import evaluation, files, graphs, scores
from hopweave.session import create_small_df
from tests.support.brute_force import batches_of
from tests.support.compare import collect_sorted_rows

ROWS, PARTITIONS = 300_000, 16


@pytest.fixture
def shuffled_joins(setting):
    """Force shuffle joins with a fixed partition count and adaptive query execution disabled."""
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", PARTITIONS)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 1/3 of the rows are duplicates with key 7 and 1/6 have a null key."""
    return spark.range(ROWS, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 5000 END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled_joins, skewed, how):
    lookup = spark.range(6000).selectExpr("int(id % 4000) AS key", "id AS value")
    salted = skew.salted_lookup_join(skewed, lookup, ["key"], how)
    unsalted = skewed.join(lookup, "key", how)
    checksum = F.count("*"), F.sum(F.hash(*unsalted.columns))
    assert salted.agg(*checksum).first() == unsalted.agg(*checksum).first()


def test_salted_join_distributes_hot_key_with_duplicate_rows(
    spark, shuffled_joins, skewed
):
    lookup = spark.range(5000).selectExpr("id AS key", "id AS value")
    assert max_partition_fraction(skewed.join(lookup, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(skew.salted_lookup_join(skewed, lookup, ["key"], "left"))
        < 2 / PARTITIONS
    )


def test_uniformly_distributed_keys_are_not_salted(spark, shuffled_joins):
    (hot_keys,) = skew.find_hot_keys(
        spark.range(ROWS).selectExpr("id % 100 AS key"), ["key"]
    )
    assert not hot_keys.hashes_by_slices


def test_prefilter_is_skipped_above_broadcast_key_limit(spark, monkeypatch):
    df = spark.range(100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    assert skew.prefilter_by_keys(df, spark.range(10)).count() == 10
    assert skew.prefilter_by_keys(df, spark.range(11)) is df


def test_skewed_bucket_is_ranked_across_multiple_tasks(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_WINDOW_ROWS", 1000)
    ids = sorted({*range(0, 80_000, 10), *range(2000), *range(2**62, 2**62 + 200)})
    vertices = create_small_df(spark, zip(reversed(ids)), "id bigint")
    assigned = assign_batches(vertices)
    ids_by_batch = assigned.groupBy("batch_id").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    expected = sorted(
        ([ids[position] for position in batch],) for batch in batches_of(ids)
    )
    assert collect_sorted_rows(ids_by_batch, "ids") == expected
    assert count_batches(vertices, Batching()) == len(expected)
    assert max_partition_fraction(assigned) < 1 / 3


def test_scoring_avoids_broadcast_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(scores.linear_scores(spark, sample_dir))
    assert "Broadcast" not in plan
    assert "partial_sum" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_split_predicate_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(test,true)" in plan_of(graphs.assemble_vertices(spark, sample_dir))


def test_worst_scored_vertices_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "100, Partial" in plan_of(
        evaluation.worst_scored_vertices(spark, sample_dir)
    )


def test_large_top_n_uses_multi_stage_ranking(spark, setting, plan_of):
    setting("spark.sql.shuffle.partitions", 40)
    df = spark.range(60_000).selectExpr("id", "id % 20 = 0 AS rare")
    top_n = skew.top_n_per_group(df, ["rare"], [F.desc("id"), "id"], 1200)
    assert len(re.findall(r"^\(\d+\) Window$", plan_of(top_n), re.MULTILINE)) == 3
    for rare in False, True:
        ids = [id for id in reversed(range(60_000)) if (id % 20 == 0) == rare][:1200]
        assert collect_sorted_rows(
            top_n.filter(top_n.rare == rare), "place", "id"
        ) == list(enumerate(ids, 1))


def test_split_scoring_shuffles_links_once(spark, sample_dir, plan_of):
    plan = plan_of(scores.linear_scores(spark, sample_dir, split="test"))
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[src#\d+L, dst#", plan)) == 1


def test_hot_links_are_deduplicated_before_shuffle(
    spark, shuffled_joins, skewed, plan_of
):
    links = skewed.selectExpr("key AS src", "payload % 100 AS dst")
    edges = Graph(spark.range(5000), links).edges()
    assert "Union" in plan_of(edges)
    assert collect_sorted_rows(edges) == collect_sorted_rows(links.dropna().distinct())


@pytest.mark.parametrize("multigraph", [False, True])
def test_induced_edges_avoid_broadcast(spark, plan_of, multigraph):
    links = spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    edges = Graph(spark.range(50), links, multigraph=multigraph).stored().edges()
    assert "Broadcast" not in plan_of(edges)
    assert collect_sorted_rows(edges) == [(id, id + 1) for id in range(49)]


def test_prepare_split_graphs_computes_degrees_without_broadcast(
    spark, odd_dir, plan_of
):
    assert "Broadcast" not in plan_of(files.prepare_split_graphs(spark, odd_dir))


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("key", ["key", "payload % 5000 + 1"])
def test_salted_join_preserves_requested_partition_count(spark, skewed, key, distinct):
    df = skewed.selectExpr(f"{key} AS key", "payload").filter("key != 1")
    lookup = skew.disable_broadcast(
        spark.range(5000).selectExpr("id AS key", "id AS value")
    )
    salted = skew.salted_lookup_join(df, lookup, ["key"], distinct=distinct, tasks=9)
    unsalted = (df.distinct() if distinct else df).join(lookup, "key")
    checksum = F.count("*"), F.sum(F.hash(*unsalted.columns))
    assert salted.rdd.getNumPartitions() == 9
    assert salted.agg(*checksum).first() == unsalted.agg(*checksum).first()
