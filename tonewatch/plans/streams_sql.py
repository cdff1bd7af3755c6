"""DuckDB SQL for the final results of the streaming jobs."""

from tonewatch.plans.shared_sql import (
    MEASURES,
    MESSAGES,
    OUTCOME_COUNTS,
    SCORED_MESSAGES,
)

_SERVED_MESSAGES = f"""{SCORED_MESSAGES},
timeline AS (SELECT saved_at, max(model_version) AS model_version FROM saved_models GROUP BY saved_at),
served AS (
    SELECT *, sentiment AS label
    FROM (SELECT messages.*, model_version FROM messages ASOF LEFT JOIN timeline ON appended_at >= saved_at)
    LEFT JOIN scores USING (text, model_version)
)"""

MESSAGE_SOURCE_SQL = "SELECT msg_offset, producer_id, appended_at, hex(payload) AS payload_hex FROM topic_messages"

STREAM_SCORE_SQL = f"WITH {SCORED_MESSAGES} SELECT msg_offset, margin, probability, prediction FROM scored_messages"

STREAM_MODEL_REFRESH_SQL = f"""
WITH {_SERVED_MESSAGES}
SELECT msg_offset, coalesce(id, '') AS id, model_version, prediction AS toxicity_prediction FROM served
"""

STREAM_MESSAGE_REJECTS_SQL = f"""
WITH {MESSAGES}
SELECT msg_offset, producer_id, reason, hex(payload) AS payload_hex FROM records WHERE reason IS NOT NULL
"""

STREAM_FORWARD_TOXIC_SQL = f"""
WITH {SCORED_MESSAGES} SELECT msg_offset, id, text, probability FROM scored_messages WHERE prediction = 1
"""

STREAM_HOURLY_TOXICITY_SQL = f"""
WITH {SCORED_MESSAGES},
timed AS (SELECT *, date_trunc('hour', coalesce(sent_at, appended_at)) AS hour_start FROM scored_messages)
SELECT hour_start, count(*) AS n, count(*) FILTER (prediction = 1) AS n_toxic, n_toxic / n AS toxic_share,
       count(*) FILTER (appended_at > hour_start + INTERVAL 70 MINUTE) AS n_late
FROM timed GROUP BY hour_start
"""

STREAM_LIVE_METRICS_SQL = f"""
WITH {_SERVED_MESSAGES}
SELECT day, model_version, {OUTCOME_COUNTS}, {MEASURES}
FROM served WHERE label IS NOT NULL AND model_version IS NOT NULL GROUP BY day, model_version
"""

STREAM_TWEET_TALLY_SQL = f"""
WITH {SCORED_MESSAGES}
SELECT id, count(*) AS n_messages, count(*) FILTER (prediction = 1) AS n_toxic,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen, max(msg_offset) AS last_offset,
       arg_max(text, msg_offset) AS last_text, arg_max(prediction, msg_offset) AS last_prediction
FROM scored_messages WHERE id <> '' GROUP BY id
"""

STREAM_TOXICITY_ALERTS_SQL = f"""
WITH {SCORED_MESSAGES},
windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, appended_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           prediction
    FROM scored_messages
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS n,
       count(*) FILTER (prediction = 1) AS n_toxic, n_toxic / n AS toxic_share
FROM windows GROUP BY window_start HAVING n >= 10 AND 10 * n_toxic >= 7 * n
"""

STREAM_PRODUCER_RUNS_SQL = f"""
WITH {SCORED_MESSAGES},
pauses AS (
    SELECT producer_id, appended_at, reason, prediction,
           appended_at > lag(appended_at) OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM records LEFT JOIN current_scores USING (text) WHERE producer_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY producer_id ORDER BY appended_at)
),
runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY producer_id ORDER BY appended_at) AS run FROM pauses
)
SELECT producer_id, min(appended_at) AS run_start, max(appended_at) AS run_end, count(*) AS n_records,
       count(reason) AS n_invalid, count(*) FILTER (prediction = 1) AS n_toxic
FROM runs GROUP BY producer_id, run
"""
