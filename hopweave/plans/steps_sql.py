"""DuckDB reference queries for the individual training steps."""

from hopweave.plans import shared_sql as shared


def _batch_gradients(model: str) -> str:
    return f"""{shared.TRAIN_GRAPH},{shared.BATCHES},{shared.TWO_BIAS_INPUTS},{shared.cells(model)},
input_columns AS (
    SELECT batch_id, i::INTEGER AS i, list(x ORDER BY id) AS xs
    FROM (SELECT id, unnest(h) AS x, unnest(range(102)) AS i FROM inputs) JOIN batches USING (id)
    GROUP BY ALL),
error_columns AS (
    SELECT batch_id, k, list(delta ORDER BY id) AS deltas
    FROM cells JOIN batches USING (id) GROUP BY ALL),
gradients AS (
    SELECT batch_id, i, k, list_dot_product(xs, deltas) AS gradient
    FROM input_columns JOIN error_columns USING (batch_id))"""


def _most_frequent_length(table: str, column: str) -> str:
    return f"""(
    SELECT len({column}) AS width FROM {table} WHERE {column} IS NOT NULL
    GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1)"""


INITIAL_WEIGHTS = f"""
WITH layouts AS (
    SELECT layout, 2 * {_most_frequent_length("node_features", "features")} + constants AS inputs,
           {_most_frequent_length("node_labels", "labels")} AS labels
    FROM (VALUES ('two_bias', 2), ('one_bias', 1)) AS t(layout, constants)),
grid AS (
    SELECT *, unnest(range(labels))::INTEGER AS k
    FROM (SELECT *, unnest(range(inputs))::INTEGER AS i FROM layouts))
SELECT layout, i, k,
       if(i = inputs - 1, 0,
          (('0x' || md5(concat_ws(':', 42, i, k))[:8])::BIGINT / pow(2, 32) - 0.5) / sqrt(inputs))
           AS w
FROM grid"""

BATCH_GRADIENTS = f"""
WITH {_batch_gradients("'current'")}
SELECT batch_id, i, list(gradient ORDER BY k) AS gradient FROM gradients GROUP BY batch_id, i"""

MEAN_GRADIENT = f"""
WITH {_batch_gradients("'start'")}
SELECT i, k, avg(gradient) AS gradient FROM gradients GROUP BY i, k"""

UPDATED_WEIGHTS = f"""
WITH {_batch_gradients("'current'")},
weights AS (
    SELECT i, unnest(range(121))::INTEGER AS k, unnest(w) AS x
    FROM model_weights WHERE model_name = 'current')
SELECT i, k, x - 0.001 * coalesce(avg(gradient), 0) AS w
FROM weights LEFT JOIN gradients USING (i, k) GROUP BY i, k, x"""
