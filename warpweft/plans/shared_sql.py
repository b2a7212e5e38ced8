"""DuckDB common table expressions (CTEs) shared by the reference queries, for use inside a ``WITH`` clause."""

DOC_TERM_CTE = """
docs AS (SELECT i, CASE WHEN label BETWEEN 0 AND 19 THEN label END AS label FROM corpus_docs),
terms AS (SELECT j, CASE WHEN label BETWEEN 0 AND 19 THEN label END AS label FROM corpus_terms),
clusters AS (SELECT range::INT AS g FROM range(20)),
entries AS (
    SELECT i, j, v, docs.label AS row_label, terms.label AS col_label
    FROM term_counts JOIN docs USING (i) JOIN terms USING (j) WHERE isfinite(v)
),
cells AS (SELECT i, j, row_label, col_label, sum(v) AS v FROM entries GROUP BY ALL HAVING sum(v) <> 0),
grand AS (SELECT coalesce(sum(v), 0) AS n FROM entries),
row_totals AS (SELECT i, label, coalesce(sum(v), 0) AS r FROM docs LEFT JOIN entries USING (i) GROUP BY ALL),
col_totals AS (SELECT j, label, coalesce(sum(v), 0) AS c FROM terms LEFT JOIN entries USING (j) GROUP BY ALL)
"""

LINKS_CTE = """
links AS (
    SELECT from_j, to_j, sum(v) AS v FROM term_links
    WHERE isfinite(v) AND from_j IN (SELECT j FROM corpus_terms) AND to_j IN (SELECT j FROM corpus_terms)
    GROUP BY ALL
)
"""

CHECKED_LINES_CTE = r"""
shapes AS (SELECT matrix, max(n_rows) AS n_rows, max(n_cols) AS n_cols FROM matrix_shapes GROUP BY ALL),
split_lines AS (SELECT *, string_split(line, ',') AS f FROM matrix_lines),
parsed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS i,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS j,
        TRY_CAST(regexp_extract(
            f[3], '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS v
    FROM split_lines
),
checked_lines AS (
    SELECT line_id, matrix, line, i, j, v, n_cols, CASE
        WHEN line IS NULL OR len(f) < 3 THEN 'too_few_fields'
        WHEN i IS NULL OR j IS NULL THEN 'bad_index'
        WHEN v IS NULL OR NOT isfinite(v) THEN 'bad_value'
        WHEN n_rows IS NULL OR i < 0 OR j < 0 OR i >= n_rows OR j >= n_cols THEN 'out_of_shape'
    END AS reason
    FROM parsed_lines LEFT JOIN shapes USING (matrix)
)
"""
