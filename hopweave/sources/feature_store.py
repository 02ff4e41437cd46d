"""A persistent feature table maintained by upserting a feed of updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.vectors import feature_validation_error
from hopweave.operators.skew import broadcast_if_small, prefilter_by_keys
from hopweave.operators.updates import latest_versions, filter_newer_updates
from hopweave.sources.checked import Checked
from hopweave.sources.merged_table import MergedTable
from hopweave.storage import Location, materialize


def validate_updates(updates: DataFrame, width: int) -> Checked:
    """Reject updates whose vector does not have ``width`` finite values."""
    reason = feature_validation_error(F.col("features"), width)
    entry = F.to_json(F.struct(*updates.columns))
    return Checked.of("feature_updates", updates, updates.columns, reason, entry)


class FeatureStore:
    """Stores the latest vector for each id, versioned by update timestamp and update id.

    Because versions are stored, updates can be late, duplicated, or split across multiple loads.
    """

    def __init__(self, folder: Location):
        schema = (
            "id bigint, features array<double>, updated_at timestamp, update_id bigint"
        )
        self.table = MergedTable(folder, schema, latest_versions)

    def initialize(self, features: DataFrame) -> None:
        """Commit ``features`` as the initial load, unless the store is already initialized."""
        null_version_columns = {
            "updated_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
        }
        self.table.commit(0, features.withColumns(null_version_columns))

    def upsert(self, updates: DataFrame) -> None:
        """Upsert valid updates, skipping the write if none is newer than its stored version."""
        load_number = self.table.load_count()
        latest_df = materialize(latest_versions(updates))
        existing_df = self.table.read_unmerged(load_number).filter(
            "update_id IS NOT NULL"
        )
        newer_df = materialize(
            filter_newer_updates(
                latest_df, prefilter_by_keys(existing_df, latest_df.select("id"))
            )
        )
        if not newer_df.isEmpty():
            self.table.commit(load_number, newer_df)

    def read(self) -> DataFrame:
        """Return the latest vector per id. Only updates are grouped; initial rows are scanned."""
        unmerged_df = self.table.read_unmerged(self.table.load_count())
        updates = unmerged_df.filter("update_id IS NOT NULL")
        initial_df = unmerged_df.filter("update_id IS NULL")
        unchanged_df = initial_df.join(
            broadcast_if_small(updates.select("id")), "id", "left_anti"
        )
        return unchanged_df.unionByName(latest_versions(updates))
