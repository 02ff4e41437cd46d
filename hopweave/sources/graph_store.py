"""Graphs stored as a vertex table and an edge table, partitioned by graph or split."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.model import Widths
from hopweave.sources.tables import SCHEMAS, table_location, write_widths
from hopweave.storage import Location

COLLECTION_TABLES = ("collection_nodes", "collection_edges")


@dataclass(frozen=True)
class GraphStore:
    """Vertex and edge tables partitioned by ``key``, so that reads can use partition pruning.

    ``tables`` holds the location and schema of the vertex table, followed by the edge table's.
    """

    folder: Location
    key: str
    tables: list[tuple[Location, str]]

    @classmethod
    def of_splits(cls, folder: Location) -> "GraphStore":
        """Return a store for the train, validation and test graphs."""
        schemas = {
            "vertices": "split string, id bigint, features array<double>, labels array<double>",
            "edges": "split string, src bigint, dst bigint",
        }
        return cls(
            folder,
            "split",
            [(folder / name, schema) for name, schema in schemas.items()],
        )

    @classmethod
    def of_collection(cls, folder: Location) -> "GraphStore":
        """Return a store for a collection of separate graphs. It is also a valid data folder."""
        tables = [
            (table_location(folder, name), SCHEMAS[name]) for name in COLLECTION_TABLES
        ]
        return cls(folder, "graph_id", tables)

    @classmethod
    def of_pieces(cls, folder: Location) -> "GraphStore":
        """Return a store with one collection per split, avoiding many tiny per-graph partitions."""
        tables = cls.of_collection(folder).tables
        return cls(
            folder,
            "split",
            [(location, f"split string, {schema}") for location, schema in tables],
        )

    def write(self, vertices: DataFrame, edges: DataFrame, widths: Widths) -> None:
        """Write both tables, overwriting all previously stored graphs."""
        for (location, _), df in zip(self.tables, (vertices, edges), strict=True):
            location.write_table(df, [self.key])
        write_widths(self.folder, widths)

    def read(self, *partition_values: str | int) -> tuple[DataFrame, DataFrame]:
        """Read the vertices and edges of the given partitions, or of all partitions by default."""
        partition_filter = (
            F.col(self.key).isin(*partition_values) if partition_values else F.lit(True)
        )
        vertices, edges = (
            location.read_table(schema) for location, schema in self.tables
        )
        return vertices.filter(partition_filter), edges.filter(partition_filter)
