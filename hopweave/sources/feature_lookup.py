"""Look up node features by joining id maps to matrix rows on shard id and row index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import feature_validation_error
from hopweave.operators.skew import salted_lookup_join, disable_broadcast
from hopweave.sources.checked import Checked, is_file_rejection

ROW_KEYS = ["shard_id", "row_idx"]


def look_up_features(id_maps: Checked, matrices: Checked, width: int) -> Checked:
    """Return ``shard_id``, ``id`` and ``features`` per entry, rejecting missing or invalid rows."""
    matrix_rows = matrices.rows.select(*ROW_KEYS, "features")
    joined_df = salted_lookup_join(
        id_maps.accepted, disable_broadcast(matrix_rows), ROW_KEYS, "left"
    )
    reason = F.when(F.isnull("features"), "row_missing").otherwise(
        feature_validation_error(F.col("features"), width)
    )
    entry = F.concat_ws(": ", "id", "row_idx")
    return Checked.of(
        "feature_lookup", joined_df, ["shard_id", "id", "features"], reason, entry
    )


def audit_lookup(
    shards: DataFrame, id_maps: Checked, matrices: Checked, width: int
) -> DataFrame:
    """Return each shard's ``status`` and, if it is ok, counts of its entries and rows by outcome.

    Entries and matrix rows are counted per row index and then per shard, so no vector is shuffled.
    """
    entry_status = F.when(is_file_rejection(), "bad_map").otherwise(
        F.coalesce("reason", F.lit("entry"))
    )
    row_status = (
        F.when(is_file_rejection(), "bad_matrix")
        .when(feature_validation_error(F.col("features"), width).isNull(), "good_row")
        .otherwise("bad_row")
    )
    statuses = [
        "bad_map",
        "id_invalid",
        "index_invalid",
        "entry",
        "bad_matrix",
        "good_row",
        "bad_row",
    ]
    counts_per_row = (
        id_maps.rows.select(*ROW_KEYS, entry_status.alias("fate"))
        .unionByName(matrices.rows.select(*ROW_KEYS, row_status.alias("fate")))
        .unionByName(shards.select("shard_id"), allowMissingColumns=True)
        .groupBy(ROW_KEYS)
        .agg(
            *(F.count_if(F.col("fate") == status).alias(status) for status in statuses)
        )
    )
    shard_status = (
        F.when(F.sum("bad_map") > 0, "bad_map")
        .when(F.sum("bad_matrix") > 0, "bad_matrix")
        .otherwise("ok")
    )
    count_exprs = {
        "bad_keys": "sum(id_invalid)",
        "bad_indexes": "sum(index_invalid + if(good_row + bad_row = 0, entry, 0))",
        "bad_vectors": "sum(entry * bad_row)",
        "matched": "sum(entry * good_row)",
        "unused_rows": "sum(if(entry = 0, good_row + bad_row, 0))",
    }
    return counts_per_row.groupBy("shard_id").agg(
        shard_status.alias("status"),
        *(
            F.when(shard_status == "ok", F.expr(expr)).alias(name)
            for name, expr in count_exprs.items()
        ),
    )
