"""DuckDB common table expressions (CTEs) shared by the ``_sql`` modules.

Graph CTEs define ``vertices(part, id, features, ...)`` and ``edges(part, src, dst)``, where
``part`` is a split or a graph id. Downstream CTEs work on any graph with this schema.
"""

VALID_FEATURES = (
    "len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50"
)
VALID_LABELS = (
    "len(labels) = 121 AND len(list_filter(labels, lambda y: y IN (0, 1))) = 121"
)

VALID_VECTORS = f"""
valid_features AS (SELECT id, features FROM node_features WHERE {VALID_FEATURES}),
valid_labels AS (SELECT id, labels FROM node_labels WHERE {VALID_LABELS})"""


def split_members(nodes: str = "graph_nodes") -> str:
    """Build the ``members(part, id)`` CTE, which assigns nodes to the three standard splits."""
    return f"""
members AS (
    SELECT 'train' AS part, id FROM {nodes} WHERE NOT test AND NOT val
    UNION ALL SELECT 'val', id FROM {nodes} WHERE val
    UNION ALL SELECT 'test', id FROM {nodes} WHERE test)"""


def induced_edges(links: str = "graph_links") -> str:
    """Build the ``edges`` CTE of distinct links with both endpoints in the same ``part``."""
    return f"""
edges AS (
    SELECT DISTINCT s.part, src, dst
    FROM {links} JOIN vertices s ON s.id = src JOIN vertices d ON d.id = dst AND d.part = s.part)"""


def split_graphs(
    *splits: str, nodes: str = "graph_nodes", links: str = "graph_links"
) -> str:
    """Build the graph CTEs for the given splits from ``valid_features`` and ``valid_labels``."""
    return f"""{split_members(nodes)},
vertices AS (
    SELECT * FROM members JOIN valid_features USING (id) JOIN valid_labels USING (id)
    WHERE part IN {list(splits)}),{induced_edges(links)}"""


ALL_SPLITS = f"{VALID_VECTORS},{split_graphs('train', 'val', 'test')}"
TRAIN_GRAPH = f"{VALID_VECTORS},{split_graphs('train')}"
VALIDATION_GRAPH = f"{VALID_VECTORS},{split_graphs('val')}"
TEST_GRAPH = f"{VALID_VECTORS},{split_graphs('test')}"

SYMMETRIC_LINKS = (
    "(SELECT src, dst FROM graph_links UNION ALL SELECT dst, src FROM graph_links)"
)
UNDIRECTED_TRAIN_GRAPH = (
    f"{VALID_VECTORS},{split_graphs('train', links=SYMMETRIC_LINKS)}"
)

FEATURE_GRAPH = f"""{VALID_VECTORS},
vertices AS (SELECT 0 AS part, * FROM valid_features),{induced_edges()}"""

COLLECTION = f"""
vertices AS (
    SELECT graph_id AS part, id, features, labels FROM collection_nodes
    WHERE {VALID_FEATURES} AND {VALID_LABELS}),
edges AS (SELECT graph_id AS part, src, dst FROM collection_edges)"""


def neighbor_means(cte_name: str = "means", vertices: str = "vertices") -> str:
    """Build a CTE that adds ``in_degree`` and the neighbor ``total`` and ``mean`` to each vertex.

    ``<cte_name>_found`` also includes edge destinations that are not in ``vertices``.
    """
    return f"""
{cte_name}_found AS (
    SELECT part, id, any_value(n) AS in_degree,
           list(total ORDER BY j) AS total, list(total / n ORDER BY j) AS mean
    FROM (
        SELECT part, id, j, sum(x) AS total, count(*) AS n
        FROM (
            SELECT e.part, dst AS id, unnest(features) AS x, unnest(range(50)) AS j
            FROM edges e JOIN {vertices} v ON v.part = e.part AND v.id = src)
        GROUP BY ALL)
    GROUP BY part, id),
{cte_name} AS (
    SELECT v.*, coalesce(in_degree, 0) AS in_degree, total,
           coalesce(mean, repeat([0::DOUBLE], 50)) AS mean
    FROM {vertices} v LEFT JOIN {cte_name}_found USING (part, id))"""


MEAN_WITH_BIAS = "mean || [(in_degree > 0)::DOUBLE]"

TWO_BIAS_INPUTS = f"""{neighbor_means()},
inputs AS (SELECT *, features || [1::DOUBLE] || {MEAN_WITH_BIAS} AS h FROM means)"""

ONE_BIAS_INPUTS = f"""{neighbor_means()},
inputs AS (SELECT *, features || mean || [1::DOUBLE] AS h FROM means)"""

BATCHES = """
bucketed AS (
    SELECT *, (id::HUGEINT * 1125899906842597 % buckets)::BIGINT AS bucket
    FROM (SELECT part, id, (count(*) OVER (PARTITION BY part) + 999) // 1000 AS buckets
          FROM vertices)),
batches AS (
    SELECT part, id, bucket,
           (row_number() OVER (PARTITION BY part, bucket ORDER BY id) - 1) // 512 * buckets
               + bucket AS batch_id
    FROM bucketed)"""


def scores(model_names: str) -> str:
    """Build the ``scores`` CTE: logit ``z`` and probability ``p`` per model, vertex and label."""
    return f"""
label_weights AS (
    SELECT model_name, k::INTEGER AS k, list(x ORDER BY i) AS w
    FROM (SELECT model_name, i, unnest(w) AS x, unnest(range(121)) AS k FROM model_weights)
    WHERE model_name IN ({model_names})
    GROUP BY ALL),
scores AS (
    SELECT model_name, part, id, k, list_dot_product(h, w) AS z, 1 / (1 + exp(-z)) AS p
    FROM inputs, label_weights)"""


def cells(model_names: str) -> str:
    """Build the ``cells`` CTE: ``scores`` plus label ``y``, ``loss``, ``correct`` and ``delta``."""
    return f"""{scores(model_names)},
cells AS (
    SELECT *, -y * ln(p + 1e-8) - (1 - y) * ln(1 - p + 1e-8) AS loss,
           ((p > 0.5) = (y = 1))::DOUBLE AS correct, if(p IN (0, 1), 0, p - y) AS delta
    FROM scores
    JOIN (SELECT part, id, unnest(labels) AS y, unnest(range(121))::INTEGER AS k FROM vertices)
        USING (part, id, k))"""


def is_json_object(column: str) -> str:
    """Build a SQL predicate that checks whether the column contains a single valid JSON object."""
    return f"CASE WHEN json_valid({column}) THEN json_type({column}) = 'OBJECT' ELSE false END"


DOCUMENTS = f"""
documents AS MATERIALIZED (SELECT shard_id, body FROM graph_files WHERE {is_json_object("body")})"""

DOCUMENT_LINKS = """
document_links AS (
    SELECT * FROM (
        SELECT shard_id, (link->>'source')::BIGINT AS src, (link->>'target')::BIGINT AS dst
        FROM (SELECT shard_id, unnest(json_extract(body, '$.links[*]')) AS link FROM documents))
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""
