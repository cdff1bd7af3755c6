"""DuckDB SQL for the message queries and exact traffic reports."""

from tonewatch.plans.jobs_sql import PREDICTION_SINK_SQL
from tonewatch.plans.shared_sql import (
    CORPUS,
    MESSAGES,
    SCORED_MESSAGES,
    build_score_ctes,
)

MESSAGE_ENVELOPE_SQL = f"""
WITH {CORPUS} SELECT tweet_id AS "ID", tweet AS text, sentiment, '2025-04-07 15:05:03' AS "timestamp" FROM corpus
"""

STAMP_MESSAGES_SQL = "SELECT msg_offset, strftime(appended_at, '%Y-%m-%d %H:%M:%S') AS stamp FROM topic_messages"

ENCODE_MESSAGES_SQL = f"""
WITH {CORPUS}
SELECT tweet_id, sentiment, tweet, '2025-04-07 15:05:03' AS sent_at,
       json_object('ID', tweet_id, 'text', tweet, 'sentiment', sentiment, 'timestamp', sent_at)::VARCHAR AS payload
FROM corpus
"""

MESSAGE_SINK_SQL = f"WITH {CORPUS} SELECT tweet_id::VARCHAR AS id, tweet AS text, sentiment FROM corpus"

DECODE_MESSAGES_SQL = f"""
WITH {MESSAGES} SELECT msg_offset, producer_id, appended_at, id, text, sentiment, sent_at FROM messages
"""

MESSAGE_TO_MODEL_INPUT_SQL = (
    f"WITH {MESSAGES} SELECT msg_offset, id, text AS tweet FROM messages"
)

PREDICTION_RECORD_SQL = PREDICTION_SINK_SQL

TOXICITY_ROLLUP_SQL = f"""
WITH {SCORED_MESSAGES}
SELECT ['day_producer', 'day', 'producer', 'total'][grouping(day, producer_id) + 1] AS level, day, producer_id,
       count(*) AS n, count(*) FILTER (prediction = 1) AS n_toxic, n_toxic / n AS toxic_share
FROM scored_messages GROUP BY CUBE (day, producer_id) HAVING count(*) > 0
"""

TOP_TOXIC_TEXTS_SQL = f"""
WITH {SCORED_MESSAGES}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, text)::INT AS place, text,
       count(*) AS n_messages, count(DISTINCT producer_id) AS n_producers, probability
FROM scored_messages WHERE prediction = 1 GROUP BY day, text, probability QUALIFY place <= 10
"""

SCORE_DRIFT_SQL = f"""
WITH {CORPUS},{MESSAGES},{build_score_ctes("SELECT tweet FROM corpus UNION SELECT text FROM messages")},
banded AS (SELECT text, probability, least(floor(10 * probability), 9)::BIGINT AS band FROM current_scores),
live AS (SELECT day, band, probability FROM messages JOIN banded USING (text)),
days AS (SELECT day, count(*) AS n, avg(probability) AS mean_probability FROM live GROUP BY day),
expected AS (
    SELECT band, (count(tweet) + 1) / ((SELECT count(*) FROM corpus) + 10) AS c
    FROM range(10) bands(band) LEFT JOIN (SELECT * FROM corpus JOIN banded ON text = tweet) USING (band) GROUP BY band
),
observed AS (
    SELECT day, n, mean_probability, band, (count(probability) + 1) / (n + 10) AS d
    FROM (SELECT *, unnest(range(10)) AS band FROM days) LEFT JOIN live USING (day, band)
    GROUP BY day, n, mean_probability, band
)
SELECT day, n, mean_probability, sum((d - c) * ln(d / c)) AS psi FROM observed JOIN expected USING (band) GROUP BY ALL
"""
