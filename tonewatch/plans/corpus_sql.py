"""DuckDB reference SQL for the corpus queries."""

from tonewatch.plans.shared_sql import (
    CORPUS,
    PREPARED_DATASETS,
    RANKED_CORPUS,
    SPLIT_CORPUS,
)

MERGE_CORPORA_SQL = f"WITH {CORPUS} SELECT tweet_id, sentiment, tweet FROM corpus"

MERGE_CONFIGURED_SOURCES_SQL = """
SELECT 'labeled_tweets' AS source, tweet_id::VARCHAR AS source_id, (tweet_class < 2)::INT AS sentiment, tweet
FROM labeled_tweets WHERE tweet IS NOT NULL AND tweet_class IN (0, 1, 2)
UNION ALL
SELECT 'sentiment_tweets', text_id, 0, text FROM sentiment_tweets WHERE text IS NOT NULL AND sentiment = 'positive'
UNION ALL
SELECT 'documents', doc_id::VARCHAR, toxic, text
FROM documents JOIN labels USING (doc_id) WHERE text IS NOT NULL AND toxic IN (0, 1)
"""

VALIDATE_SOURCES_SQL = """
WITH source_rows AS (
    SELECT 'labeled_tweets' AS source, tweet_id::VARCHAR AS source_id, tweet_class::VARCHAR AS raw_label, tweet,
           tweet_class IN (0, 1, 2) AS known
    FROM labeled_tweets
    UNION ALL
    SELECT 'sentiment_tweets', text_id, sentiment, text, sentiment IN ('positive', 'neutral', 'negative', '0', '1', '2')
    FROM sentiment_tweets
)
SELECT source, source_id, raw_label, tweet,
       CASE WHEN tweet IS NULL THEN 'null_text' WHEN raw_label IS NULL THEN 'null_label'
            WHEN NOT known THEN 'unknown_label' END AS reason
FROM source_rows WHERE reason IS NOT NULL
"""

SOURCE_CLASS_COUNTS_SQL = """
WITH labeled AS (
    SELECT count(*) FILTER (tweet_class = 0) AS "0", count(*) FILTER (tweet_class = 1) AS "1",
           count(*) FILTER (tweet_class = 2) AS "2", count(*) - "0" - "1" - "2" AS other,
           "0" AS clean, "1" + "2" AS toxic
    FROM labeled_tweets
),
moods AS (
    SELECT count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'neutral') AS neutral,
           count(*) FILTER (sentiment = 'negative') AS negative, count(*) - positive - neutral - negative AS other
    FROM sentiment_tweets
)
SELECT 'labeled_tweets' AS source, * FROM (UNPIVOT labeled ON * INTO NAME category VALUE n)
UNION ALL SELECT 'sentiment_tweets', * FROM (UNPIVOT moods ON * INTO NAME category VALUE n)
"""

CLASS_COUNTS_SQL = f"""
WITH {CORPUS}
SELECT sentiment, count(tweet) AS n FROM (VALUES (0), (1)) classes(sentiment) LEFT JOIN corpus USING (sentiment)
GROUP BY sentiment
"""

POLARITY_TOTALS_SQL = """
SELECT count(*) FILTER (tweet_class IN (1, 2)) AS n_toxic, count(*) FILTER (tweet_class = 0) AS n_clean
FROM labeled_tweets
"""

STAGE_BALANCE_REPORT_SQL = f"""
WITH {PREPARED_DATASETS},
staged AS (
    SELECT 'merged' AS stage, sentiment, tweet FROM corpus
    UNION ALL SELECT 'capped', sentiment, tweet FROM capped
    UNION ALL SELECT 'test', sentiment, tweet FROM test
    UNION ALL SELECT 'train', sentiment, tweet FROM train
),
cells AS (SELECT stage, unnest([0, 1]) AS sentiment FROM unnest(['merged', 'capped', 'test', 'train']) stages(stage))
SELECT stage, sentiment, count(tweet) AS n, coalesce(n / nullif(sum(n) OVER (PARTITION BY stage), 0), 0) AS share
FROM cells LEFT JOIN staged USING (stage, sentiment) GROUP BY stage, sentiment
"""

RANK_WITHIN_CLASS_SQL = (
    f"WITH {RANKED_CORPUS} SELECT sentiment, row_num, tweet_id, tweet FROM ranked"
)

CAP_PER_CLASS_SQL = f"WITH {PREPARED_DATASETS} SELECT * FROM capped"

BALANCE_CLASSES_SQL = f"""
WITH {CORPUS}
SELECT tweet_id, sentiment, tweet FROM corpus
QUALIFY row_number() OVER (
    PARTITION BY sentiment ORDER BY md5(concat('42:', tweet_id, ':', tweet)), tweet, tweet_id NULLS FIRST
) <= (SELECT least(count(*) FILTER (sentiment = 0), count(*) FILTER (sentiment = 1)) FROM corpus)
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {RANKED_CORPUS},
test AS (SELECT tweet_id, sentiment, tweet FROM ranked WHERE row_num <= 3 * class_size // 10)
SELECT 'test' AS split, * FROM test
UNION ALL SELECT 'train', * FROM (SELECT tweet_id, sentiment, tweet FROM corpus EXCEPT SELECT * FROM test)
"""

HASH_SPLIT_SQL = f"WITH {SPLIT_CORPUS} SELECT * FROM split_corpus"

SAMPLE_WITH_REPLACEMENT_SQL = f"""
WITH {CORPUS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY tweet, tweet_id NULLS FIRST, sentiment) - 1 AS number, count(*) OVER () AS n
    FROM corpus
),
draws AS (SELECT number AS draw_id, ('0x' || md5('42:' || number)[1:15])::BIGINT % n AS drawn FROM numbered)
SELECT draw_id, tweet_id, sentiment, tweet FROM draws JOIN numbered ON number = drawn
"""
