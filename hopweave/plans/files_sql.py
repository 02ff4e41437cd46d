"""DuckDB reference queries for the file jobs. SQL cannot decode the binary matrices."""

from hopweave.plans import shared_sql as shared


def _map_entries(table: str, column: str) -> str:
    return f"""
maps AS MATERIALIZED (
    SELECT shard_id, {column} AS body FROM {table} WHERE {shared.is_json_object(column)}),
entries AS (
    SELECT shard_id, try_cast(key AS BIGINT) AS id, value
    FROM (SELECT shard_id, unnest(json_keys(body)) AS key,
                 unnest(json_extract(body, '$.*')) AS value FROM maps)
    WHERE regexp_full_match(key, '[0-9]+') AND id IS NOT NULL)"""


_NODES = """
document_nodes AS (
    SELECT shard_id, (node->>'id')::BIGINT AS id,
           (node->>'test')::BOOLEAN AS test, (node->>'val')::BOOLEAN AS val
    FROM (SELECT shard_id, unnest(json_extract(body, '$.nodes[*]')) AS node FROM documents)
    WHERE id IS NOT NULL)"""

_LABELS = f"""{_map_entries("class_map_files", "body")},
label_entries AS (
    SELECT * FROM (SELECT shard_id, id, try_cast(value AS DOUBLE[]) AS labels FROM entries
                   WHERE regexp_full_match(value, '\\[[-+0-9.eE,]*\\]'))
    WHERE {shared.VALID_LABELS})"""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?{_WHITESPACE_PATTERN}"
_LINE_PATTERN = rf'{_WHITESPACE_PATTERN}([0-9]+|"[0-9]+"){_WHITESPACE_PATTERN};{_WHITESPACE_PATTERN}\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\]{_WHITESPACE_PATTERN}'

_FEATURES = f"""
feature_entries AS (
    SELECT * FROM (
        SELECT shard_id, try_cast(regexp_extract(line, '[0-9]+') AS BIGINT) AS id,
               try_cast(regexp_extract_all(split_part(line, ';', 2), '[-+0-9.eE]+') AS DOUBLE[])
                   AS features
        FROM feature_lines WHERE regexp_full_match(line, '{_LINE_PATTERN}'))
    WHERE id IS NOT NULL AND {shared.VALID_FEATURES})"""


def _drop_conflicting_entries(table: str, columns: str) -> str:
    distinct_query = f"SELECT DISTINCT id, {columns} FROM {table}"
    return f"(SELECT * FROM ({distinct_query}) QUALIFY count(*) OVER (PARTITION BY id) = 1)"


DOCUMENT_STATUSES = f"""
WITH {shared.DOCUMENTS},
counts AS (
    SELECT shard_id, coalesce(json_array_length(body, '$.nodes'), 0)::BIGINT AS node_count,
           coalesce(json_array_length(body, '$.links'), 0)::BIGINT AS link_count
    FROM documents)
SELECT shard_id,
       CASE WHEN body IS NULL THEN 'missing' WHEN node_count IS NULL THEN 'invalid' ELSE 'ok' END
           AS status,
       node_count, link_count
FROM graph_files LEFT JOIN counts USING (shard_id)"""

DOCUMENT_NODES = f"WITH {shared.DOCUMENTS},{_NODES} SELECT * FROM document_nodes"

DOCUMENT_LINKS = (
    f"WITH {shared.DOCUMENTS},{shared.DOCUMENT_LINKS} SELECT * FROM document_links"
)

CLASS_MAP_ENTRIES = f"WITH {_LABELS} SELECT * FROM label_entries"

FEATURE_LINES = f"WITH {_FEATURES} SELECT * FROM feature_entries"

ID_MAP_ENTRIES = f"""
WITH {_map_entries("matrix_files", "id_map")}
SELECT shard_id, id, try_cast(value AS BIGINT) AS row_idx FROM entries
WHERE json_type(value) IN ('BIGINT', 'UBIGINT') AND row_idx >= 0"""

EXPORTED_FEATURES = (
    f"SELECT id, features FROM node_features WHERE {shared.VALID_FEATURES}"
)

PREPARED_VERTICES = f"""
WITH {shared.DOCUMENTS},{_NODES},{shared.DOCUMENT_LINKS},{_LABELS},{_FEATURES},
nodes AS {_drop_conflicting_entries("document_nodes", "test, val")},
valid_features AS {_drop_conflicting_entries("feature_entries", "features")},
valid_labels AS {_drop_conflicting_entries("label_entries", "labels")},
{shared.split_graphs("train", "val", "test", nodes="nodes", links="document_links")}
SELECT part AS split, id, features, labels,
       (SELECT count(*) FROM edges e WHERE e.part = v.part AND dst = id) AS in_degree,
       (SELECT count(*) FROM edges e WHERE e.part = v.part AND src = id) AS out_degree
FROM vertices v"""
