"""Load graphs and models from the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.errors import MissingInputError
from hopweave.model import Layout, Model
from hopweave.operators.gradients import initial_model
from hopweave.operators.graph import Graph
from hopweave.operators.vertices import (
    join_vector_tables,
    split_graph,
    split_graphs,
    filter_valid_features,
    filter_valid_labels,
)
from hopweave.sources.delivery import Delivery
from hopweave.sources.graph_store import COLLECTION_TABLES
from hopweave.sources.hubs import read_hubs
from hopweave.sources.models import load_model, read_weights
from hopweave.sources.tables import has_table, read_table, read_widths, stream_table
from hopweave.storage import Location

# Default models in the weights table used to initialize training, by layout.
INITIAL_MODEL_NAMES = {Layout.TWO_BIAS: "start", Layout.ONE_BIAS: "collection_start"}

log = logging.getLogger(__name__)


class Dataset:
    """Provides access to the tables defined in ``sources.tables`` under a single path.

    Vectors have 50 features and 121 labels, unless overridden by ``widths.json`` in the directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        if not self.folder.exists():
            raise MissingInputError(f"there is no data folder {path}")
        self.widths = read_widths(self.folder)
        self.delivery = Delivery(self.folder)

    def table(self, name: str) -> DataFrame:
        return read_table(self.folder, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.folder, name)

    def links(self) -> DataFrame:
        """Return ``src`` and ``dst`` for every raw edge of the main graph."""
        return self.table("graph_links").select("src", "dst")

    def features(self) -> DataFrame:
        """Return the valid feature vectors of the main graph."""
        return filter_valid_features(self.table("node_features"), self.widths)

    def labels(self) -> DataFrame:
        """Return the valid label vectors of the main graph."""
        return filter_valid_labels(self.table("node_labels"), self.widths)

    def graph_of(self, vertices: DataFrame, keys: tuple[str, ...] = ()) -> Graph:
        """Return the subgraph of the main graph induced by the given vertices."""
        links, hubs = self.links(), read_hubs(self.folder)
        nodes = (
            self.table("node_features")
            if has_table(self.folder, "node_features")
            else None
        )
        return Graph(vertices, links, self.widths, keys, known_hubs=hubs, nodes=nodes)

    def graph(self, split: str) -> Graph:
        """Return the graph for a split: ``train``, ``val``, ``test``, or a SQL node predicate."""
        return split_graph(self._whole_graph(), split)

    def split_graphs(self, *splits: str) -> Graph:
        """Return the graphs for the given splits (default: train, val, test), keyed by ``split``."""
        return split_graphs(self._whole_graph(), *splits)

    def collection(self, split: str = "train") -> Graph:
        """Return the graph collection. Node ids are local to a graph and duplicate edges are kept.

        ``split`` applies only if the directory contains a separate collection for each split.
        """
        return self.collection_of(*self.collection_tables(split))

    def collection_tables(self, split: str = "train") -> list[DataFrame]:
        """Return the collection's raw node and edge tables."""
        return [
            (
                df.filter(F.col("split") == split).drop("split")
                if "split" in df.columns
                else df
            )
            for df in map(self.table, COLLECTION_TABLES)
        ]

    def collection_of(self, nodes: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph collection from the given node and edge rows."""
        vertices = filter_valid_labels(
            filter_valid_features(nodes, self.widths), self.widths
        )
        return Graph(
            vertices,
            edges,
            self.widths,
            keys=("graph_id",),
            multigraph=True,
            nodes=nodes,
        )

    def model(self, name: str, layout: Layout = Layout.TWO_BIAS) -> Model:
        """Load a model from a path, or by name from the weights table (must match ``layout``)."""
        if "/" in name:
            model = load_model(Location(self.spark, name))
            model.require_fit(self.widths)
            return model
        weights = read_weights(
            self.table("model_weights"), name, layout.shape(self.widths)
        )
        return Model(weights, layout)

    def starting_model(
        self, name: str | None, layout: Layout = Layout.TWO_BIAS
    ) -> Model:
        """Load the named initial model, which must exist. An empty name gives seeded random weights.

        If ``name`` is None, use ``INITIAL_MODEL_NAMES``, or random weights if there is no weights
        table.
        """
        if name is None and has_table(self.folder, "model_weights"):
            name = INITIAL_MODEL_NAMES[layout]
        if name:
            return self.model(name, layout)
        log.info("starting from seeded random weights")
        return initial_model(self.spark, self.widths, layout)

    def _whole_graph(self) -> Graph:
        return self.graph_of(
            join_vector_tables(
                self.table("graph_nodes"), self.features(), self.labels()
            )
        )
