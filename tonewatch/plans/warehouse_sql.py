"""DuckDB SQL for the warehouse queries."""

from tonewatch.plans.corpus_sql import CLASS_COUNTS_SQL
from tonewatch.plans.shared_sql import CORPUS, SCORED_MESSAGES, UPLOADS

CREATE_DATABASE_SQL = CLASS_COUNTS_SQL

CREATE_PARQUET_TABLE_SQL = "SELECT * FROM labeled_tweets"

WAREHOUSE_SUMMARY_SQL = f"""
WITH {CORPUS},{SCORED_MESSAGES},
stored AS (
    SELECT 'processed_data' AS table_name, sentiment AS label, tweet AS text FROM corpus
    UNION ALL SELECT 'predictions', prediction, text FROM scored_messages
),
cells AS (SELECT table_name, unnest([0, 1]) AS label FROM unnest(['processed_data', 'predictions']) names(table_name))
SELECT table_name, label, count(text) AS n, coalesce(n / nullif(sum(n) OVER (PARTITION BY table_name), 0), 0) AS share
FROM cells LEFT JOIN stored USING (table_name, label) GROUP BY table_name, label
"""

PREDICTIONS_AGAINST_CORPUS_SQL = f"""
WITH {CORPUS},{SCORED_MESSAGES},
stored AS (
    SELECT tweet_id::VARCHAR AS id,
           CASE avg(sentiment) WHEN 0 THEN 'clean' WHEN 1 THEN 'toxic' ELSE 'conflicting' END AS label
    FROM corpus GROUP BY tweet_id
)
SELECT if(coalesce(id, '') = '', 'no_id', coalesce(label, 'unknown')) AS stored_label,
       prediction AS toxicity_prediction, count(*) AS n_messages, count(DISTINCT nullif(id, '')) AS n_ids
FROM scored_messages LEFT JOIN stored USING (id) GROUP BY ALL
"""

WAREHOUSE_UPSERT_UPLOADS_SQL = f"""
WITH {UPLOADS},
candidates AS (
    SELECT tweet_id, tweet_class, tweet, file_id, uploaded_at FROM labeled_uploads JOIN csv_uploads USING (file_id)
    UNION ALL SELECT tweet_id, tweet_class, tweet, NULL, NULL FROM labeled_tweets
)
SELECT tweet_id, (tweet_class > 0)::INT AS sentiment, tweet, file_id
FROM candidates WHERE tweet_id IS NOT NULL AND tweet IS NOT NULL AND tweet_class IN (0, 1, 2)
QUALIFY row_number() OVER (
    PARTITION BY tweet_id ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, tweet_class > 0 DESC, tweet DESC
) = 1
"""
