"""DuckDB SQL for the scoring and model explainability queries."""

from tonewatch.plans.shared_sql import (
    CORPUS,
    SCORED_CORPUS,
    SCORED_MESSAGES,
    build_feature_ctes,
    build_score_ctes,
)

_CURRENT_WEIGHTS = """
current_weights AS (
    SELECT bucket_no, idf * coefficient AS weight
    FROM model_weights WHERE model_version = (SELECT max(model_version) FROM saved_models)
)"""

BATCH_PREDICT_SQL = f"""
WITH {build_score_ctes("SELECT text FROM sentiment_tweets")}
SELECT text_id, text, margin, probability, prediction FROM sentiment_tweets JOIN current_scores USING (text)
"""

MODEL_SAVE_SQL = f"""
WITH {SCORED_CORPUS}
SELECT (SELECT max(model_version) FROM saved_models) AS model_version,
       count(*) AS n_scored, count(*) FILTER (margin > 0) AS n_toxic,
       min(margin) AS min_margin, max(margin) AS max_margin, avg(probability) AS mean_probability
FROM scored_corpus
"""

MODEL_LOAD_SQL = f"""
WITH {SCORED_CORPUS}
SELECT tweet_id, sentiment, tweet, margin, probability, prediction, model_version FROM scored_corpus
"""

MODEL_SAVE_LOAD_SQL = f"""
WITH {build_score_ctes("SELECT tweet FROM labeled_tweets")},
scored AS (SELECT scores.* FROM labeled_tweets JOIN scores ON text = tweet)
SELECT model_version, (SELECT count(DISTINCT lower(word)) FROM stop_words)::INT AS n_stop_words,
       count(margin) AS n_scored, count(*) FILTER (margin > 0) AS n_toxic,
       min(margin) AS min_margin, max(margin) AS max_margin, avg(probability) AS mean_probability
FROM saved_models LEFT JOIN scored USING (model_version) GROUP BY model_version
"""

EXPLAIN_PREDICTIONS_SQL = f"""
WITH {SCORED_MESSAGES},{_CURRENT_WEIGHTS},
contributions AS (
    SELECT text, term, count(*) AS occurrences, count(*) * weight AS contribution
    FROM terms JOIN buckets USING (term) JOIN current_weights USING (bucket_no) GROUP BY text, term, weight
)
SELECT msg_offset, row_number() OVER (PARTITION BY msg_offset ORDER BY contribution DESC, term)::INT AS place,
       term, occurrences, contribution
FROM scored_messages JOIN contributions USING (text) WHERE prediction = 1 AND contribution > 0 QUALIFY place <= 3
"""

TOP_WEIGHTED_TERMS_SQL = f"""
WITH {CORPUS},{build_feature_ctes("SELECT tweet FROM corpus")},{_CURRENT_WEIGHTS},
strongest AS (
    SELECT if(weight > 0, 'toxic', 'clean') AS direction,
           row_number() OVER (PARTITION BY weight > 0 ORDER BY abs(weight) DESC, bucket_no)::INT AS place,
           bucket_no, weight
    FROM current_weights WHERE weight <> 0 QUALIFY place <= 50
),
occurrences AS (
    SELECT bucket_no, term, count(*) AS n FROM corpus JOIN terms ON text = tweet JOIN buckets USING (term) GROUP BY ALL
)
SELECT direction, place, bucket_no, weight, count(term) AS n_terms,
       first(term ORDER BY n DESC, term) AS top_term, coalesce(max(n), 0) AS top_occurrences
FROM strongest LEFT JOIN occurrences USING (bucket_no) GROUP BY direction, place, bucket_no, weight
"""
