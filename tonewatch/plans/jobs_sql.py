"""DuckDB SQL for the expected output of the end-to-end jobs."""

from tonewatch.plans.shared_sql import (
    CORPUS,
    CORPUS_METRICS,
    PREPARED_DATASETS,
    SCORED_MESSAGES,
)

PREPARE_DATASET_SQL = f"""
WITH {PREPARED_DATASETS}
SELECT 'corpus' AS dataset, * FROM capped
UNION ALL SELECT 'train', * FROM train
UNION ALL SELECT 'test', * FROM test
"""

EVALUATE_SAVED_MODEL_SQL = f"""
WITH {CORPUS_METRICS}
SELECT (SELECT max(model_version) FROM saved_models) AS model_version, * FROM corpus_metrics
"""

WAREHOUSE_LOAD_CORPUS_SQL = (
    f"WITH {CORPUS} SELECT tweet_id::VARCHAR AS _c0, sentiment, tweet FROM corpus"
)

PREDICTION_SINK_SQL = f"""
WITH {SCORED_MESSAGES}
SELECT coalesce(id, '') AS id, text, prediction AS toxicity_prediction, msg_offset, model_version, day
FROM scored_messages
"""

STREAM_TO_WAREHOUSE_SQL = (
    f"SELECT id, text, toxicity_prediction FROM ({PREDICTION_SINK_SQL})"
)
