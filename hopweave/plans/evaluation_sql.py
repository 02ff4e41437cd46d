"""DuckDB SQL reference queries for the evaluation jobs."""

from hopweave.plans import shared_sql as shared

_CURRENT_CELLS = f"""{shared.TWO_BIAS_INPUTS},{shared.cells("'current'")}"""

_BATCH_MEANS = f"""{shared.BATCHES},{_CURRENT_CELLS},
batch_means AS (
    SELECT part, batch_id, count(DISTINCT id) AS vertex_count,
           avg(loss) AS loss, avg(correct) AS accuracy
    FROM cells JOIN batches USING (part, id) GROUP BY ALL)"""

BATCH_METRICS = f"""
WITH {shared.TRAIN_GRAPH},{_BATCH_MEANS}
SELECT batch_id, vertex_count, loss, accuracy FROM batch_means"""

SPLIT_METRICS = f"""
WITH {shared.ALL_SPLITS},{_BATCH_MEANS}
SELECT part AS split, vertex_count, batch_count, loss, accuracy, pooled_loss, pooled_accuracy
FROM (SELECT part, count(*) AS batch_count, avg(loss) AS loss, avg(accuracy) AS accuracy
      FROM batch_means GROUP BY ALL)
JOIN (SELECT part, count(DISTINCT id) AS vertex_count,
             avg(loss) AS pooled_loss, avg(correct) AS pooled_accuracy
      FROM cells GROUP BY ALL) USING (part)"""

GRAPH_METRICS = f"""
WITH {shared.COLLECTION},{shared.ONE_BIAS_INPUTS},{shared.cells("'collection_current'")}
SELECT *, avg(loss) OVER () AS mean_loss, avg(accuracy) OVER () AS mean_accuracy
FROM (SELECT part AS graph_id, count(DISTINCT id) AS vertex_count,
             avg(greatest(z, 0) + ln(1 + exp(-abs(z))) - y * z) AS loss, avg(correct) AS accuracy
      FROM cells GROUP BY ALL)"""

MODEL_RANKING = f"""
WITH {shared.VALIDATION_GRAPH},{shared.TWO_BIAS_INPUTS},
{shared.cells("SELECT model_name FROM model_weights GROUP BY ALL HAVING count(*) = 102")}
SELECT *, row_number() OVER (ORDER BY loss, model_name)::INTEGER AS place
FROM (SELECT model_name, avg(loss) AS loss, avg(correct) AS accuracy FROM cells GROUP BY ALL)"""

LABEL_CONFUSION = f"""
WITH {shared.TEST_GRAPH},{_CURRENT_CELLS}
SELECT k, count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
       count(*) FILTER (p <= 0.5 AND y = 1) AS fn, count(*) FILTER (p <= 0.5 AND y = 0) AS tn,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, avg(loss) AS loss
FROM cells GROUP BY k"""

RANKING_QUALITY = f"""
WITH {shared.ALL_SPLITS},{_CURRENT_CELLS},
ranked AS (
    SELECT part, k, y, avg(y) OVER (label ORDER BY score DESC) AS precision,
           (rank() OVER (label ORDER BY score) + count(*) OVER (label ORDER BY score)) / 2
               AS mid_rank
    FROM (SELECT *, round(z, 9) AS score FROM cells)
    WINDOW label AS (PARTITION BY part, k))
SELECT part AS split, k, sum(y)::BIGINT AS positive_count, sum(1 - y)::BIGINT AS negative_count,
       (avg(mid_rank) FILTER (y = 1) - (positive_count + 1) / 2) / nullif(negative_count, 0)
           AS roc_auc,
       avg(precision) FILTER (y = 1) AS average_precision
FROM ranked GROUP BY part, k"""

FEATURE_ABLATION_LOSSES = f"""
WITH {shared.VALIDATION_GRAPH},{shared.neighbor_means()},
feature_means AS (
    SELECT j::INTEGER AS j, avg(features[j + 1]) AS feature_mean
    FROM vertices, range(50) positions(j) GROUP BY ALL),
inputs AS (
    SELECT {{'j': j, 'own': own, 'around': around}} AS part, id,
           list_transform(features || [1::DOUBLE] || {shared.MEAN_WITH_BIAS}, lambda x, i:
               if(own AND i = j + 1 OR around AND in_degree > 0 AND i = j + 52, feature_mean, x))
               AS h
    FROM means, feature_means, (VALUES (false), (true)) o(own), (VALUES (false), (true)) a(around)),
{shared.scores("'current'")},
losses AS (
    SELECT s.part.j, s.part.own, s.part.around, -ln(if(labels[k + 1] = 1, p, 1 - p) + 1e-8) AS loss
    FROM scores s JOIN vertices USING (id))
SELECT j, feature_mean,
       favg(loss) FILTER (NOT own AND NOT around) AS base_loss,
       favg(loss) FILTER (own AND NOT around) AS loss_without_own,
       favg(loss) FILTER (NOT own AND around) AS loss_without_neighbors,
       favg(loss) FILTER (own AND around) AS loss_without_both
FROM losses JOIN feature_means USING (j) GROUP BY ALL"""

TOP_LOSS_VERTICES = f"""
WITH {shared.ALL_SPLITS},{_CURRENT_CELLS}
SELECT part AS split,
       row_number() OVER (PARTITION BY part ORDER BY round(loss, 9) DESC, id)::INTEGER AS place,
       id, loss, in_degree, wrong_count
FROM (SELECT part, id, avg(loss) AS loss, sum(1 - correct)::INTEGER AS wrong_count
      FROM cells GROUP BY ALL)
JOIN inputs USING (part, id)
QUALIFY place <= 100"""
