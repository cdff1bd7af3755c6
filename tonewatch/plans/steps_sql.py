"""DuckDB SQL for the individual corpus preparation steps."""

from tonewatch.plans.shared_sql import CORPUS, PREPARED_DATASETS, RANKED_CORPUS

_INTEGER_SENTIMENT = r"CASE WHEN regexp_full_match(sentiment, '\s*[+-]?\d+\s*') THEN try_cast(sentiment AS INT) END"

PREVIEW_ROWS_SQL = """
SELECT * EXCLUDE (no_id)
FROM (SELECT tweet_id IS NULL AS no_id, * FROM labeled_tweets ORDER BY ALL NULLS FIRST LIMIT 10)
"""

DROP_COLUMNS_SQL = "SELECT tweet_id, tweet_class, tweet FROM labeled_tweets"

RENAME_COLUMNS_SQL = (
    "SELECT tweet_id, tweet_class AS sentiment, tweet FROM labeled_tweets"
)

SELECT_COLUMNS_SQL = "SELECT sentiment, text FROM sentiment_tweets"

EXCLUDE_LABELS_SQL = "SELECT sentiment, text FROM sentiment_tweets WHERE sentiment NOT IN ('neutral', 'negative')"

ENCODE_LABEL_SQL = f"""
SELECT sentiment, text, if(sentiment = 'positive', 0, {_INTEGER_SENTIMENT}) AS label FROM sentiment_tweets
"""

CAST_LABEL_SQL = (
    f"SELECT sentiment, text, {_INTEGER_SENTIMENT} AS label FROM sentiment_tweets"
)

COLLAPSE_CLASSES_SQL = "SELECT tweet_id, if(tweet_class = 2, 1, tweet_class) AS sentiment, tweet FROM labeled_tweets"

ALIGN_SCHEMA_SQL = (
    "SELECT NULL::BIGINT AS tweet_id, sentiment, text AS tweet FROM sentiment_tweets"
)

UNION_BY_NAME_SQL = f"""
SELECT tweet_id, tweet_class::VARCHAR AS sentiment, tweet FROM labeled_tweets UNION ALL {ALIGN_SCHEMA_SQL}
"""

FILTER_CLASS_SQL = (
    f"WITH {CORPUS} SELECT tweet_id, sentiment, tweet FROM corpus WHERE sentiment = 1"
)

SORT_BY_TEXT_SQL = f"""
WITH {CORPUS}
SELECT row_number() OVER (ORDER BY tweet, tweet_id NULLS FIRST, sentiment) AS position, tweet_id, sentiment, tweet
FROM corpus
"""

FILTER_CLASS_QUOTA_SQL = f"""
WITH {RANKED_CORPUS} SELECT tweet_id, sentiment, tweet, row_num FROM ranked WHERE row_num <= 10000
"""

TOP_K_OF_CLASS_SQL = f"WITH {PREPARED_DATASETS} SELECT * FROM test WHERE sentiment = 1"

EXCEPT_DISTINCT_SQL = f"""
WITH {PREPARED_DATASETS} SELECT tweet_id, sentiment, tweet FROM corpus EXCEPT SELECT * FROM test
"""
