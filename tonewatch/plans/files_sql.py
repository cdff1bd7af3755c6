"""DuckDB SQL for the CSV ingestion queries."""

from tonewatch.plans.corpus_sql import MERGE_CORPORA_SQL
from tonewatch.plans.shared_sql import UPLOADS, is_valid_numeric_sql

CSV_DIR_SCAN_SQL = MERGE_CORPORA_SQL

CSV_SCAN_LABELED_SQL = f"WITH {UPLOADS} SELECT * FROM labeled_uploads"

CSV_SCAN_SENTIMENT_SQL = f"WITH {UPLOADS} SELECT * FROM sentiment_uploads"

CSV_SCAN_INFER_SQL = f"""
WITH {UPLOADS},
headers AS (
    SELECT layout, (generate_subscripts(f, 1) - 1)::INT AS position, unnest(f) AS header
    FROM (SELECT layout, arg_min(f, file_id) AS f FROM upload_lines WHERE line_no = 1 GROUP BY layout)
),
fields AS (SELECT layout, (generate_subscripts(f, 1) - 1)::INT AS position, unnest(f) AS field FROM upload_records)
SELECT layout, position, coalesce(header, '_c' || position) AS column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and({is_valid_numeric_sql("field", "INT")}) THEN 'int'
            WHEN bool_and({is_valid_numeric_sql("field", "BIGINT")}) THEN 'bigint'
            WHEN bool_and({is_valid_numeric_sql("field", "DOUBLE")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS n_filled
FROM headers LEFT JOIN fields USING (layout, position) GROUP BY layout, position, header
"""

CSV_UPLOAD_AUDIT_SQL = f"""
WITH {UPLOADS},
good AS (SELECT file_id FROM labeled_uploads UNION ALL SELECT file_id FROM sentiment_uploads),
counted AS (
    SELECT file_id, file_name, layout,
           (SELECT count(*) FROM upload_records r WHERE r.file_id = u.file_id) AS n_records,
           (SELECT count(*) FROM good g WHERE g.file_id = u.file_id) AS n_good,
           (SELECT count(*) FROM uploaded_corpus c WHERE c.file_id = u.file_id) AS n_usable
    FROM csv_uploads u WHERE layout IN ('labeled', 'sentiment')
)
SELECT file_id, file_name, layout, n_records, n_good, n_records - n_good AS n_bad, n_usable FROM counted
"""

STREAM_UPLOAD_INGEST_SQL = f"WITH {UPLOADS} SELECT * FROM uploaded_corpus"
