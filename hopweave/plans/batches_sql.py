"""DuckDB SQL reference queries for the batching jobs."""

from hopweave.plans import shared_sql as shared

NODE_BUCKETS = """
SELECT id, (id::HUGEINT * 1125899906842597 % 200)::BIGINT AS bucket FROM graph_nodes"""

BATCH_ASSIGNMENT = f"""
WITH {shared.TRAIN_GRAPH},{shared.BATCHES}
SELECT id, bucket, batch_id FROM batches"""

BATCHED_INPUTS = f"""
WITH {shared.TRAIN_GRAPH},{shared.BATCHES},{shared.TWO_BIAS_INPUTS}
SELECT id, batch_id, h, labels FROM inputs JOIN batches USING (id)"""

STACKED_BATCHES = f"""
SELECT batch_id, list(id ORDER BY id) AS ids, list(h ORDER BY id) AS inputs,
       list(labels ORDER BY id) AS labels
FROM ({BATCHED_INPUTS}) GROUP BY batch_id"""
