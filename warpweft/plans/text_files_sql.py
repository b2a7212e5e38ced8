"""DuckDB reference SQL for the queries in :mod:`warpweft.plans.text_files`."""

from warpweft.plans.shared_sql import CHECKED_LINES_CTE

VALIDATE_MATRIX_LINES = f"""
WITH {CHECKED_LINES_CTE} SELECT line_id, matrix, line, reason FROM checked_lines WHERE reason IS NOT NULL
"""

DENSE_ROW_VECTORS = f"""
WITH {CHECKED_LINES_CTE},
cells AS (SELECT i, j, n_cols, sum(v) AS v FROM checked_lines WHERE reason IS NULL AND matrix = 'narrow' GROUP BY ALL),
grid AS (SELECT i, unnest(range(n_cols)) AS j FROM (SELECT DISTINCT i, n_cols FROM cells))
SELECT i, list(coalesce(v, 0) ORDER BY j) AS vec FROM grid LEFT JOIN cells USING (i, j) GROUP BY i
"""

WRITE_MATRIX_TEXT = "SELECT i, j, v FROM term_counts WHERE isfinite(v)"

WRITE_LABEL_FILE = """
SELECT row_number() OVER (ORDER BY i) - 1 AS line_no,
    CASE WHEN label BETWEEN 0 AND 19 THEN label ELSE -1 END AS label
FROM corpus_docs
"""
