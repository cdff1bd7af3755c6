"""Shared DuckDB common table expressions (CTEs) used to build the SQL for the named queries."""

CORPUS = """
corpus AS (
    SELECT 'labeled_tweets' AS source, tweet_id, (tweet_class > 0)::INT AS sentiment, tweet
    FROM labeled_tweets WHERE tweet IS NOT NULL AND tweet_class IN (0, 1, 2)
    UNION ALL
    SELECT 'sentiment_tweets', NULL, (sentiment IN ('1', '2'))::INT, text
    FROM sentiment_tweets WHERE text IS NOT NULL AND sentiment IN ('positive', '0', '1', '2')
)"""

RANKED_CORPUS = f"""{CORPUS},
ranked AS (
    SELECT tweet_id, sentiment, tweet, count(*) OVER (PARTITION BY sentiment) AS class_size,
           row_number() OVER (PARTITION BY sentiment ORDER BY tweet, tweet_id NULLS FIRST) AS row_num
    FROM corpus
)"""

PREPARED_DATASETS = f"""{RANKED_CORPUS},
capped AS (SELECT tweet_id, sentiment, tweet FROM ranked WHERE row_num <= 10000),
test AS (SELECT tweet_id, sentiment, tweet FROM ranked WHERE row_num <= 3000),
train AS (SELECT * FROM capped EXCEPT SELECT * FROM test)"""

SPLIT_CORPUS = f"""{CORPUS},
split_corpus AS (
    SELECT if(('0x' || md5(tweet)[1:8])::BIGINT % 10 < 3, 'test', 'train') AS split, tweet_id, sentiment, tweet
    FROM corpus
)"""

MESSAGES = r"""
decoded AS (SELECT *, try(decode(payload)) AS body FROM topic_messages),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS message
    FROM decoded
),
records AS (
    SELECT msg_offset, producer_id, appended_at, payload, appended_at::DATE AS day,
           CASE WHEN json_type(message, '$.ID') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN message ->> '$.ID' END AS id,
           CASE WHEN json_type(message, '$.text') = 'VARCHAR' THEN message ->> '$.text' END AS text,
           CASE (message -> '$.sentiment')::VARCHAR WHEN '0' THEN 0 WHEN '1' THEN 1 END AS sentiment,
           CASE WHEN regexp_full_match(message ->> '$.timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(message ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') END AS sent_at,
           CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
                WHEN body IS NULL THEN 'bad_encoding'
                WHEN message IS NULL THEN 'bad_json'
                WHEN json_type(message, '$.text') IS DISTINCT FROM 'VARCHAR' THEN 'no_text' END AS reason
    FROM parsed
),
messages AS (SELECT * EXCLUDE (payload, reason) FROM records WHERE reason IS NULL)"""

# MurmurHash3 (x86, 32-bit, seed 42) of each distinct term: mix the little-endian blocks, combine them and finalize.
_BUCKETS = """
term_words AS (
    SELECT term, strlen(term)::UBIGINT AS size,
           [rpad(hex(encode(term))[8 * i + 1:8 * i + 8], 8, '0') FOR i IN range(strlen(term) // 4 + 1)] AS words
    FROM (SELECT DISTINCT term FROM terms)
),
term_keys AS (
    SELECT term, size, [
        (((k << 15) | (k >> 17)) & 4294967295) * 461845907 & 4294967295
        FOR k IN [('0x' || w[7:8] || w[5:6] || w[3:4] || w[1:2])::UBIGINT * 3432918353 & 4294967295 FOR w IN words]
    ]::UBIGINT[] AS keys
    FROM term_words
),
term_states AS (
    SELECT term, xor(xor(list_reduce(
        list_prepend(42::UBIGINT, keys[:-2]),
        lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295
    ), keys[-1]), size) AS h0
    FROM term_keys
),
term_hashes AS (
    SELECT term, xor(h0, h0 >> 16) * 2246822507 & 4294967295 AS h1, xor(h1, h1 >> 13) * 3266489909 & 4294967295 AS h2,
           xor(h2, h2 >> 16)::BIGINT AS h3, if(h3 >= 2147483648, h3 - 4294967296, h3) AS signed_hash
    FROM term_states
),
buckets AS (SELECT term, signed_hash, ((signed_hash % 10000 + 10000) % 10000)::INT AS bucket_no FROM term_hashes),
term_counts AS (SELECT text, bucket_no, count(*) AS tf FROM terms JOIN buckets USING (term) GROUP BY ALL)"""


def build_feature_ctes(text_query: str) -> str:
    """Build ``tokens``, ``terms``, ``buckets`` and ``term_counts`` CTEs for a single-column query's distinct texts."""
    return rf"""
texts AS (SELECT DISTINCT text FROM ({text_query}) AS given(text) WHERE text IS NOT NULL),
token_lists AS (
    SELECT text, string_split_regex(regexp_replace(lower(text), '[ \t-\r]+$', ''), '[ \t-\r]') AS list
    FROM texts WHERE NOT regexp_full_match(text, '[ \t-\r]+')
),
tokens AS (SELECT text, (generate_subscripts(list, 1) - 1)::INT AS position, unnest(list) AS token FROM token_lists),
terms AS (
    SELECT text, (row_number() OVER (PARTITION BY text ORDER BY tokens.position) - 1)::INT AS position, token AS term
    FROM tokens WHERE token NOT IN (SELECT lower(word) FROM stop_words)
),{_BUCKETS}"""


def build_score_ctes(text_query: str) -> str:
    """Build CTEs that score the texts with every saved model (``scores``) and the latest one (``current_scores``)."""
    return f"""{build_feature_ctes(text_query)},
weighted AS (
    SELECT text, model_version, sum(tf * (idf * coefficient)) AS total
    FROM term_counts JOIN model_weights USING (bucket_no) GROUP BY ALL
),
text_versions AS (SELECT text, unnest((SELECT list(model_version) FROM saved_models)) AS model_version FROM texts),
scores AS (
    SELECT text, model_version, coalesce(total, 0) + intercept AS margin,
           1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS prediction
    FROM text_versions JOIN saved_models USING (model_version) LEFT JOIN weighted USING (text, model_version)
),
current_scores AS (SELECT * FROM scores WHERE model_version = (SELECT max(model_version) FROM saved_models))"""


SCORED_CORPUS = f"""{CORPUS},{build_score_ctes("SELECT tweet FROM corpus")},
scored_corpus AS (SELECT *, sentiment AS label FROM corpus JOIN current_scores ON text = tweet)"""

SCORED_MESSAGES = f"""{MESSAGES},{build_score_ctes("SELECT text FROM messages")},
scored_messages AS (SELECT * FROM messages JOIN current_scores USING (text))"""

OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

MEASURES = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CORPUS_METRICS = f"""{SCORED_CORPUS},
corpus_metrics AS (SELECT count(*) AS n, {OUTCOME_COUNTS}, {MEASURES} FROM scored_corpus)"""


def is_valid_numeric_sql(field: str, dtype: str) -> str:
    """Return a SQL predicate that checks whether a CSV field is empty or a valid INT, BIGINT or DOUBLE literal."""
    if dtype == "DOUBLE":
        return rf"({field} IS NULL OR regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))"
    return rf"({field} IS NULL OR regexp_full_match({field}, '[+-]?\d+') AND try_cast({field} AS {dtype}) IS NOT NULL)"


UPLOADS = rf"""
upload_texts AS (
    SELECT file_id, layout, list_filter(
        [regexp_replace(line, '\r$', '') FOR line IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+')],
        lambda line: line <> ''
    ) AS lines
    FROM csv_uploads WHERE layout IN ('labeled', 'sentiment')
),
upload_lines AS (
    SELECT file_id, layout, line_no, [
        nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
        FOR field IN regexp_extract_all(',' || line, ',(?:"[^"]*"|[^",])*')
    ] AS f
    FROM (SELECT file_id, layout, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM upload_texts)
),
upload_records AS (SELECT * FROM upload_lines WHERE line_no > 1),
labeled_uploads AS (
    SELECT file_id, try_cast(f[1] AS BIGINT) AS tweet_id, try_cast(f[2] AS INT) AS vote_count,
           try_cast(f[3] AS INT) AS hate_speech, try_cast(f[4] AS INT) AS offensive_language,
           try_cast(f[5] AS INT) AS neither, try_cast(f[6] AS INT) AS tweet_class, f[7] AS tweet
    FROM upload_records
    WHERE layout = 'labeled' AND len(f) = 7 AND {is_valid_numeric_sql("f[1]", "BIGINT")}
      AND list_bool_and([{is_valid_numeric_sql("number", "INT")} FOR number IN f[2:6]])
),
sentiment_uploads AS (
    SELECT file_id, f[2] AS tweet, f[4] AS sentiment
    FROM upload_records
    WHERE layout = 'sentiment' AND len(f) = 10
      AND {is_valid_numeric_sql("f[8]", "BIGINT")} AND {is_valid_numeric_sql("f[9]", "DOUBLE")} AND {is_valid_numeric_sql("f[10]", "INT")}
),
uploaded_corpus AS (
    SELECT file_id, tweet_id, (tweet_class > 0)::INT AS sentiment, tweet
    FROM labeled_uploads WHERE tweet IS NOT NULL AND tweet_class IN (0, 1, 2)
    UNION ALL
    SELECT file_id, NULL, (sentiment IN ('1', '2'))::INT, tweet
    FROM sentiment_uploads WHERE tweet IS NOT NULL AND sentiment IN ('positive', '0', '1', '2')
)"""
