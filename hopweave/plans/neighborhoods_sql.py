"""DuckDB reference queries for the neighborhood aggregation jobs."""

from hopweave.plans import shared_sql as shared

FEATURES_WITH_BIAS = f"""
SELECT id, features || [1::DOUBLE] AS x FROM node_features WHERE {shared.VALID_FEATURES}"""

NEIGHBOR_SUMS = f"""
WITH {shared.FEATURE_GRAPH},{shared.neighbor_means()}
SELECT id, in_degree, total AS nbr_sum FROM means WHERE in_degree > 0"""

NEIGHBOR_MEANS = f"""
WITH {shared.ALL_SPLITS},{shared.neighbor_means()}
SELECT part AS split, id, in_degree, {shared.MEAN_WITH_BIAS} AS nbr_mean FROM means"""

UNDIRECTED_NEIGHBOR_MEANS = f"""
WITH {shared.UNDIRECTED_TRAIN_GRAPH},{shared.neighbor_means()}
SELECT id, in_degree AS degree, {shared.MEAN_WITH_BIAS} AS nbr_mean FROM means"""

THREE_HOP_STATES = f"""
WITH {shared.TRAIN_GRAPH},
{shared.neighbor_means("hop1")},
{shared.neighbor_means("hop2", "(SELECT part, id, mean AS features FROM hop1)")},
{shared.neighbor_means("hop3", "(SELECT part, id, mean AS features FROM hop2)")}
SELECT id, 1 AS hop, mean AS state FROM hop1
UNION ALL SELECT id, 2, mean FROM hop2
UNION ALL SELECT id, 3, mean FROM hop3"""

LAYER_INPUTS = f"""
WITH {shared.ALL_SPLITS},{shared.TWO_BIAS_INPUTS}
SELECT part AS split, id, h FROM inputs"""
