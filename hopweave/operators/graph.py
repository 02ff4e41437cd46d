"""A graph represented as vertex and link DataFrames, with skew-aware joins between them."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.model import Widths
from hopweave.operators.edges import (
    ENDPOINT_COLUMNS,
    symmetrize_links,
    drop_incomplete_links,
    canonicalize_links,
)
from hopweave.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_lookup_join,
    prefilter_by_keys,
    disable_broadcast,
    estimate_vector_shuffle_tasks,
    estimate_expansion_tasks,
)
from hopweave.storage import materialize

# Keys that can cause skew: a high-degree source, a high-degree target, or a heavily duplicated link.
HOT_KEY_COLUMNS = {"src": ("src",), "dst": ("dst",), "link": ENDPOINT_COLUMNS}


@dataclass(frozen=True, eq=False)
class Graph:
    """A single graph, or a collection of graphs distinguished by key columns.

    Attributes:
        vertices: One row per vertex, identified by ``keys`` and ``id``.
        links: Raw ``src`` and ``dst`` rows. A link is an edge only if both endpoints are in
            ``vertices``; operators filter out the rest during their joins.
        widths: The lengths of the ``features`` and ``labels`` vectors.
        keys: The vertex columns that identify a graph, such as ``split`` or ``graph_id``.
            Links without such a column belong to every graph that contains both endpoints.
        multigraph: Whether duplicate links are kept as parallel edges.
        distinct_links: Whether the links are known to be unique, so deduplication can be skipped.
        stored_vertices: Whether the vertices are cheap to reread and need no checkpoint.
        known_hubs: Cached hot keys of the links, keyed by the names in ``HOT_KEY_COLUMNS``.
        nodes: The source table of the vertices, if it is cheaper to count.
    """

    vertices: DataFrame
    links: DataFrame
    widths: Widths = Widths()
    keys: tuple[str, ...] = ()
    multigraph: bool = False
    distinct_links: bool = False
    stored_vertices: bool = False
    known_hubs: dict[str, HotKeys] = field(default_factory=dict, repr=False)
    nodes: DataFrame | None = None

    @property
    def vertex_key(self) -> list[str]:
        return [*self.keys, "id"]

    @cached_property
    def link_tasks(self) -> int | None:
        """The task count for joining the links on ``src``, or None if one task is enough."""
        return estimate_expansion_tasks(self.links)

    def vertex_tasks(self) -> int | None:
        """Return the task count for shuffling vertex vectors, or None if the default is enough."""
        return estimate_vector_shuffle_tasks(
            self.vertices if self.nodes is None else self.nodes
        )

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        return replace(self, vertices=vertices, stored_vertices=False)

    def with_links(self, links: DataFrame) -> "Graph":
        return replace(self, links=links, distinct_links=False, known_hubs={})

    def only(self, condition: Column) -> "Graph":
        """Filter the graphs by a condition on key columns, which the links must also have."""
        return self.with_vertices(self.vertices.filter(condition)).with_links(
            self.links.filter(condition)
        )

    def undirected(self) -> "Graph":
        """Return the graph with every link present in both directions."""
        return self.with_links(symmetrize_links(self.links))

    def stored(self) -> "Graph":
        """Materialize the vertices for operators that read them repeatedly."""
        if self.stored_vertices:
            return self
        return replace(self, vertices=materialize(self.vertices), stored_vertices=True)

    def outline(self, *columns: str) -> "Graph":
        """Select the vertex key and the given columns, then materialize the vertices."""
        return self.with_vertices(
            self.vertices.select(*self.vertex_key, *columns)
        ).stored()

    def settled(self) -> "Graph":
        """Materialize the induced edges for operators that read them repeatedly."""
        return replace(
            self, links=materialize(self.edges()), distinct_links=not self.multigraph
        )

    def leading_to(self, targets: DataFrame) -> "Graph":
        """Keep the links into the materialized ``targets`` and a superset of their sources."""
        links = prefilter_by_keys(
            self._bare_links(), targets.select(F.col("id").alias("dst"))
        )
        links = materialize(self.attach(links, "dst", targets.select(self.vertex_key)))
        sources = prefilter_by_keys(
            self.vertices, links.select(F.col("src").alias("id"))
        )
        return replace(self.with_vertices(sources), links=links)

    def from_sources(self, lookup: DataFrame, tasks: int | None = None) -> DataFrame:
        """Join the links to a vertex lookup table on ``src``, deduplicating them if needed.

        Deduplication reuses the join's partitioning, so the links are shuffled once. Only links
        with enough duplicates to cause skew are deduplicated first. ``dst`` is not validated.
        See ``salted_lookup_join`` for ``tasks``.
        """
        links = self._bare_links()
        lookup = disable_broadcast(lookup)
        deduplicate = not (self.multigraph or self.distinct_links)
        if deduplicate and self.hubs("link").hashes_by_slices:
            is_hot = self.hubs("link").slices() > 1
            links = links.filter(~is_hot).union(links.filter(is_hot).distinct())
        join_keys = [*self._keys_of(links), "src"]
        sources = lookup.withColumnRenamed("id", "src")
        return salted_lookup_join(
            links,
            sources,
            join_keys,
            hot=self.hubs("src"),
            distinct=deduplicate,
            tasks=tasks,
        )

    def edges(self) -> DataFrame:
        """Return the induced edges as ``keys``, ``src`` and ``dst``. No edge spans two graphs."""
        vertex_ids = self.vertices.select(self.vertex_key)
        outgoing_links = self.from_sources(vertex_ids, self.link_tasks)
        induced_edges = self.attach(
            outgoing_links, "dst", disable_broadcast(vertex_ids), "left_semi"
        )
        return induced_edges.select(*self.keys, *ENDPOINT_COLUMNS)

    def attach(
        self, df: DataFrame, endpoint: str, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join link rows to a vertex lookup table on ``endpoint``, salting the hot keys."""
        join_keys = [*self._keys_of(df), endpoint]
        return salted_lookup_join(
            df,
            lookup.withColumnRenamed("id", endpoint),
            join_keys,
            how,
            self.hubs(endpoint),
        )

    def hubs(self, name: str) -> HotKeys:
        """Return hot keys by ``HOT_KEY_COLUMNS`` name. Graphs with the same links share a cache."""
        if not self.known_hubs:
            self.find_hubs()
        return self.known_hubs[name]

    def find_hubs(self, link_count: int | None = None) -> None:
        """Eagerly detect and cache the hot keys, more precisely if ``link_count`` is small."""
        key_sets = (
            [*self._keys_of(self.links), *columns]
            for columns in HOT_KEY_COLUMNS.values()
        )
        tasks = (
            self.link_tasks
            if link_count is None
            else estimate_expansion_tasks(self.links, link_count)
        )
        hot_keys = find_hot_keys(self.links, *key_sets, size=link_count, tasks=tasks)
        self.known_hubs.update(zip(HOT_KEY_COLUMNS, hot_keys, strict=True))

    def _bare_links(self) -> DataFrame:
        return drop_incomplete_links(self.links).select(
            *self._keys_of(self.links), *ENDPOINT_COLUMNS
        )

    def _keys_of(self, df: DataFrame) -> list[str]:
        return [key for key in self.keys if key in df.columns]


def prefilter_to_endpoints(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Prefilter the vertices to the endpoints of a small set of links before joining them."""
    return prefilter_by_keys(
        vertices, links.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id"))
    )


def filter_links_by_endpoint(graph: Graph, endpoint: str) -> DataFrame:
    """Keep links whose ``endpoint`` is a vertex, without deduplicating or checking the other end."""
    return graph.attach(
        graph.links, endpoint, graph.vertices.select(graph.vertex_key), "left_semi"
    )


def symmetric_edges(graph: Graph) -> DataFrame:
    """Return the induced edges in both directions, joining each linked pair only once."""
    return symmetrize_links(graph.with_links(canonicalize_links(graph.links)).edges())


def join_endpoint_attributes(
    graph: Graph, df: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add vertex attributes to link-derived rows as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ENDPOINT_COLUMNS:
        df = graph.attach(
            df, endpoint, _vertices_as_endpoint(graph, endpoint, columns), how
        )
    return df


def triplets(graph: Graph, columns: Sequence[str] = ("features",)) -> DataFrame:
    """Return each edge with the given vertex columns for both endpoints."""
    sources, targets = (
        _vertices_as_endpoint(graph, endpoint, columns) for endpoint in ENDPOINT_COLUMNS
    )
    edges = graph.attach(graph.from_sources(sources), "dst", targets)
    return edges.select(
        *graph.keys,
        *ENDPOINT_COLUMNS,
        *(f"{endpoint}_{name}" for endpoint in ENDPOINT_COLUMNS for name in columns),
    )


def _vertices_as_endpoint(
    graph: Graph, endpoint: str, columns: Sequence[str]
) -> DataFrame:
    """Select the vertex key and the given columns, aliased as ``<endpoint>_<column>``."""
    prefixed_columns = (F.col(name).alias(f"{endpoint}_{name}") for name in columns)
    lookup = graph.vertices.select(*graph.vertex_key, *prefixed_columns)
    has_array_columns = any(dtype.startswith("array") for _, dtype in lookup.dtypes)
    return disable_broadcast(lookup) if has_array_columns else lookup


def with_degrees(
    vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each vertex's ``in_degree`` and ``out_degree``. A self-loop counts once in each."""
    endpoints = edges.select(
        *keys, F.posexplode(F.array(*ENDPOINT_COLUMNS)).alias("_end", "id")
    )
    degrees = endpoints.groupBy(*keys, "id").agg(
        F.count_if(F.col("_end") == ENDPOINT_COLUMNS.index("dst")).alias("in_degree"),
        F.count_if(F.col("_end") == ENDPOINT_COLUMNS.index("src")).alias("out_degree"),
    )
    joined = vertices.join(disable_broadcast(degrees), [*keys, "id"], "left")
    return joined.fillna(0, ["in_degree", "out_degree"])
