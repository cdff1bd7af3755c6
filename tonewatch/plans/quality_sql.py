"""DuckDB SQL for the exact model evaluation metrics."""

from tonewatch.plans.shared_sql import (
    CORPUS_METRICS,
    SCORED_CORPUS,
    SCORED_MESSAGES,
    build_score_ctes,
)

ACCURACY_SQL = f"WITH {CORPUS_METRICS} SELECT n, tp, tn, accuracy FROM corpus_metrics"

PRECISION_SQL = f'WITH {CORPUS_METRICS} SELECT tp, fp, "precision" FROM corpus_metrics'

RECALL_SQL = f"WITH {CORPUS_METRICS} SELECT tp, fn, recall FROM corpus_metrics"

F1_SCORE_SQL = (
    f'WITH {CORPUS_METRICS} SELECT "precision", recall, f1 FROM corpus_metrics'
)

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CORPUS},
cells AS (
    SELECT source, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM unnest(['labeled_tweets', 'sentiment_tweets']) sources(source)
)
SELECT source, label, prediction, count(tweet) AS n,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY source, label), 0), 0) AS share_of_label
FROM cells LEFT JOIN scored_corpus USING (source, label, prediction) GROUP BY source, label, prediction
"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied margins their average rank.
ROC_AUC_SQL = f"""
WITH {SCORED_CORPUS},
ranks AS (
    SELECT model_version, sentiment, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM corpus JOIN scores ON text = tweet
    WINDOW by_margin AS (PARTITION BY model_version ORDER BY round(margin, 6))
)
SELECT model_version, count(*) FILTER (sentiment = 1) AS n_toxic, count(*) FILTER (sentiment = 0) AS n_clean,
       (sum(mean_rank * sentiment) - n_toxic * (n_toxic + 1) / 2) / nullif(n_toxic * n_clean, 0) AS roc_auc
FROM saved_models LEFT JOIN ranks USING (model_version) GROUP BY model_version
"""

THRESHOLD_CURVE_SQL = f"""
WITH {SCORED_CORPUS},
levels AS (
    SELECT round(margin, 6) AS threshold, sum(label) AS toxic, sum(1 - label) AS clean FROM scored_corpus GROUP BY ALL
),
totals AS (
    SELECT row_number() OVER downwards AS position, threshold,
           sum(toxic) OVER downwards::BIGINT AS tp, sum(clean) OVER downwards::BIGINT AS fp,
           sum(toxic) OVER ()::BIGINT AS all_toxic, sum(clean) OVER ()::BIGINT AS all_clean
    FROM levels WINDOW downwards AS (ORDER BY threshold DESC)
)
SELECT position, threshold, tp, fp, tp / (tp + fp) AS "precision", coalesce(tp / nullif(all_toxic, 0), 0) AS recall,
       coalesce(fp / nullif(all_clean, 0), 0) AS false_positive_rate, 2 * tp / (tp + fp + all_toxic) AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM totals
"""

CALIBRATION_REPORT_SQL = f"""
WITH {SCORED_CORPUS},
banded AS (
    SELECT least(floor(10 * probability), 9)::INT AS band, probability, label, if(label = 1, -margin, margin) AS against
    FROM scored_corpus
)
SELECT band, count(label) AS n, avg(probability) AS mean_probability, avg(label) AS toxic_share,
       avg((probability - label) ** 2) AS brier, avg(greatest(against, 0) + ln(1 + exp(-abs(against)))) AS log_loss
FROM (SELECT range::INT AS band FROM range(10)) LEFT JOIN banded USING (band) GROUP BY band
"""

FALSE_ALARMS_BY_SEGMENT_SQL = f"""
WITH {build_score_ctes("SELECT text FROM sentiment_tweets")},
friendly AS (SELECT * FROM sentiment_tweets JOIN current_scores USING (text) WHERE sentiment = 'positive'),
memberships AS (
    SELECT unnest(['country', 'age_of_user', 'time_of_tweet']) AS dimension,
           unnest([country, age_of_user, time_of_tweet]) AS value, prediction
    FROM friendly
)
SELECT dimension, coalesce(value, '') AS segment, count(*) AS n, count(*) FILTER (prediction = 1) AS n_flagged,
       n_flagged / n AS false_alarm_rate, (SELECT avg(prediction) FROM friendly) AS overall_rate
FROM memberships GROUP BY dimension, segment
"""

FLAG_RATE_BY_CLASS_SQL = f"""
WITH {build_score_ctes("SELECT tweet FROM labeled_tweets")}
SELECT tweet_class, ([hate_speech, offensive_language, neither][tweet_class + 1] = vote_count) IS TRUE AS unanimous,
       count(*) AS n, count(*) FILTER (prediction = 1) AS n_flagged, n_flagged / n AS flag_rate
FROM labeled_tweets JOIN current_scores ON text = tweet WHERE tweet_class IN (0, 1, 2) GROUP BY tweet_class, unanimous
"""

WORST_ERRORS_SQL = f"""
WITH {SCORED_CORPUS},
errors AS (
    SELECT if(label = 0, 'false_positive', 'false_negative') AS kind, tweet, margin, count(*) AS n_rows
    FROM scored_corpus WHERE prediction <> label GROUP BY ALL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY round(abs(margin), 6) DESC, tweet)::INT AS place,
       tweet, n_rows, margin
FROM errors QUALIFY place <= 100
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {SCORED_MESSAGES},
pairs AS (
    SELECT model_version AS new_version, lag(model_version) OVER (ORDER BY model_version) AS old_version
    FROM saved_models QUALIFY old_version IS NOT NULL
),
verdicts AS (
    SELECT model_version AS new_version, sentiment, prediction AS later,
           lag(prediction) OVER (PARTITION BY msg_offset ORDER BY model_version) AS earlier
    FROM messages JOIN scores USING (text)
)
SELECT new_version, old_version,
       count(*) FILTER (earlier = 0 AND later = 0) AS both_clean,
       count(*) FILTER (earlier = 1 AND later = 1) AS both_toxic,
       count(*) FILTER (earlier = 0 AND later = 1) AS became_toxic,
       count(*) FILTER (earlier = 1 AND later = 0) AS became_clean,
       count(*) FILTER (earlier <> sentiment AND later = sentiment) AS n_mended,
       count(*) FILTER (earlier = sentiment AND later <> sentiment) AS n_broken
FROM pairs LEFT JOIN verdicts USING (new_version) GROUP BY new_version, old_version
"""
