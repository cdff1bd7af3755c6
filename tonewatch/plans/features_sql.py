"""DuckDB SQL for the text feature queries and vocabulary reports."""

from tonewatch.plans.shared_sql import (
    CORPUS,
    MESSAGES,
    SPLIT_CORPUS,
    build_feature_ctes,
)

_LABELED_FEATURES = build_feature_ctes("SELECT tweet FROM labeled_tweets")
_CORPUS_FEATURES = build_feature_ctes("SELECT tweet FROM corpus")

_IDF = f"""{SPLIT_CORPUS},{_CORPUS_FEATURES},
training AS (SELECT tweet AS text FROM split_corpus WHERE split = 'train'),
frequencies AS (
    SELECT bucket_no::INT AS bucket_no, (SELECT count(*) FROM training) AS n_docs, count(text) AS doc_freq
    FROM range(10000) every_bucket(bucket_no)
    LEFT JOIN (SELECT text, bucket_no FROM training JOIN term_counts USING (text)) USING (bucket_no)
    GROUP BY every_bucket.bucket_no
),
idf_weights AS (SELECT *, ln((n_docs + 1) / (doc_freq + 1)) AS idf FROM frequencies)"""

TOKENIZE_SQL = f"""
WITH {_LABELED_FEATURES} SELECT tweet_id, position, token FROM labeled_tweets JOIN tokens ON text = tweet
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {_LABELED_FEATURES} SELECT tweet_id, position, term FROM labeled_tweets JOIN terms ON text = tweet
"""

HASHING_TF_SQL = f"""
WITH {_LABELED_FEATURES} SELECT tweet_id, bucket_no, tf FROM labeled_tweets JOIN term_counts ON text = tweet
"""

IDF_FIT_SQL = f"WITH {_IDF} SELECT * FROM idf_weights"

TFIDF_TRANSFORM_SQL = f"""
WITH {_IDF}
SELECT md5(text) AS tweet_md5, bucket_no, split, tf, tf * idf AS tfidf
FROM (SELECT DISTINCT split, tweet AS text FROM split_corpus)
JOIN term_counts USING (text) JOIN idf_weights USING (bucket_no)
"""

HASH_COLLISION_REPORT_SQL = f"""
WITH {CORPUS},{_CORPUS_FEATURES},
widths AS (SELECT unnest([1000, 10000, 100000, 1000000]) AS num_features),
loads AS (
    SELECT num_features, (signed_hash % num_features + num_features) % num_features AS bucket, count(*) AS n
    FROM (SELECT signed_hash, unnest((SELECT list(num_features) FROM widths)) AS num_features FROM buckets)
    GROUP BY ALL
)
SELECT num_features, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS used_buckets,
       count(*) FILTER (n > 1) AS shared_buckets, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_terms,
       coalesce(max(n), 0) AS max_terms
FROM widths LEFT JOIN loads USING (num_features) GROUP BY num_features
"""

TOP_TERMS_BY_CLASS_SQL = f"""
WITH {CORPUS},{_CORPUS_FEATURES},
per_text AS (SELECT text, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY ALL),
per_class AS (
    SELECT sentiment, term, count(*) AS n_tweets, sum(n)::BIGINT AS occurrences
    FROM corpus JOIN per_text ON text = tweet GROUP BY ALL
)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY n_tweets DESC, term)::INT AS place,
       term, n_tweets, occurrences, (sum(n_tweets) OVER (PARTITION BY term) - n_tweets)::BIGINT AS n_tweets_other
FROM per_class QUALIFY place <= 100
"""

UNSEEN_TERM_RATE_SQL = f"""
WITH {CORPUS},{MESSAGES},{build_feature_ctes("SELECT tweet FROM corpus UNION SELECT text FROM messages")},
live AS (
    SELECT day, term, count(*) AS n, term NOT IN (SELECT term FROM corpus JOIN terms ON text = tweet) AS unseen
    FROM messages JOIN terms USING (text) WHERE term <> '' GROUP BY day, term
)
SELECT day, coalesce(sum(n), 0)::BIGINT AS n_terms, coalesce(sum(n) FILTER (unseen), 0)::BIGINT AS n_unseen,
       coalesce(n_unseen / nullif(n_terms, 0), 0) AS unseen_rate, count(*) FILTER (unseen) AS distinct_unseen,
       first(term ORDER BY n DESC, term) FILTER (unseen) AS top_unseen
FROM (SELECT DISTINCT day FROM messages) LEFT JOIN live USING (day) GROUP BY day
"""
