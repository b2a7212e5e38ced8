"""DuckDB reference SQL for the queries in :mod:`warpweft.plans.matrices`."""

from warpweft.plans.shared_sql import DOC_TERM_CTE, LINKS_CTE

ROW_SLICE = "SELECT i, j, v FROM term_counts WHERE isfinite(v) AND i BETWEEN 0 AND 3999"

SCALE_MATRIX = (
    "SELECT i, j, v * (-1 / sum(v) OVER ()) AS v FROM term_counts WHERE isfinite(v)"
)

TRANSPOSE_MATRIX = "SELECT t.j AS i, t.i AS j, v FROM term_counts t WHERE isfinite(v)"

SPARSE_ROW_VECTORS = f"""
WITH {DOC_TERM_CTE}
SELECT i, list(j ORDER BY j) AS indices, list(v ORDER BY j) AS weights FROM cells GROUP BY i
"""

VECTORS_TO_ENTRIES = """
SELECT * FROM (SELECT i, generate_subscripts(vec, 1) - 1 AS j, unnest(vec) AS v FROM doc_vectors)
WHERE isfinite(v) AND v <> 0
"""

INDICATOR_MATRIX = """
SELECT side, id, label::BIGINT AS label_col, 1::DOUBLE AS v
FROM (SELECT 'row' AS side, i AS id, label FROM corpus_docs UNION ALL SELECT 'col', j, label FROM corpus_terms)
WHERE label BETWEEN 0 AND 19
"""

LABELS_FROM_INDICATOR = """
SELECT i, CASE WHEN label BETWEEN 0 AND 19 THEN label END AS label FROM corpus_docs
"""

COL_SUMS = f"WITH {DOC_TERM_CTE} SELECT j, c AS total FROM col_totals"

ROW_SUMS = f"WITH {DOC_TERM_CTE} SELECT i, r AS total, (0 - r) / nullif(n, 0) AS scaled FROM row_totals, grand"

MATRIX_STATS = f"""
WITH {DOC_TERM_CTE}
SELECT (SELECT count(*) FROM docs) AS n_rows, (SELECT count(*) FROM terms) AS n_cols, count(*) AS entries,
    (SELECT count(*) FROM term_counts) - count(*) AS ignored, count(DISTINCT (i, j)) AS cells,
    count(DISTINCT i) AS used_rows, count(DISTINCT j) AS used_cols, coalesce(sum(v), 0) AS total
FROM entries
"""

# In a row with n links, the first and last implicit zeros are within n + 1 columns of their respective ends,
# so only those columns need to be checked.
ROW_ARGMAX = f"""
WITH {LINKS_CTE},
ranked AS (
    SELECT j, least(row_number() OVER (ORDER BY j), row_number() OVER (ORDER BY j DESC)) AS depth FROM corpus_terms
),
probes AS (
    SELECT j AS from_j, unnest(range(1, count(to_j) + 2)) AS depth
    FROM corpus_terms LEFT JOIN links ON links.from_j = j GROUP BY j
),
candidates AS (
    SELECT from_j, to_j, sum(v) AS v
    FROM (SELECT * FROM links UNION ALL SELECT from_j, j, 0 FROM probes JOIN ranked USING (depth)) GROUP BY ALL
),
best AS (SELECT * FROM candidates QUALIFY v = max(v) OVER (PARTITION BY from_j))
SELECT from_j, max(v) AS max_value, min(to_j) AS first_j, max(to_j) AS last_j FROM best GROUP BY from_j
"""

MATRIX_TRACE = f"WITH {LINKS_CTE} SELECT coalesce(sum(v), 0) AS trace FROM links WHERE from_j = to_j"

MATRIX_ADD = f"""
WITH {LINKS_CTE}
SELECT i, j, sum(v) AS v
FROM (SELECT from_j AS i, to_j AS j, v FROM links UNION ALL SELECT to_j, from_j, v FROM links)
GROUP BY ALL HAVING sum(v) <> 0
"""

MATRIX_PRODUCT = f"""
WITH {DOC_TERM_CTE}, {LINKS_CTE}
SELECT i, to_j AS j, sum(cells.v * links.v) AS v FROM cells JOIN links ON cells.j = from_j
GROUP BY i, to_j HAVING sum(cells.v * links.v) <> 0
"""

TWO_STEP_TERM_LINKS = f"""
WITH {LINKS_CTE}
SELECT one.from_j AS i, two.to_j AS j, sum(one.v * two.v) AS v FROM links one JOIN links two ON one.to_j = two.from_j
GROUP BY ALL HAVING sum(one.v * two.v) <> 0
"""

MATRIX_TIMES_INDICATOR = f"""
WITH {DOC_TERM_CTE}
SELECT i, list(coalesce(s, 0) ORDER BY g) AS product FROM (SELECT DISTINCT i FROM entries) CROSS JOIN clusters
LEFT JOIN (SELECT i, col_label AS g, sum(v) AS s FROM entries GROUP BY ALL) USING (i, g) GROUP BY i
"""

INDEPENDENCE_MATRIX = """
WITH flat AS (
    SELECT i, generate_subscripts(vec, 1) - 1 AS j, unnest(vec) AS v FROM doc_vectors
    WHERE len(vec) = 128 AND len([x FOR x IN vec IF isfinite(x)]) = 128
)
SELECT i, j, sum(v) OVER (PARTITION BY i) * sum(v) OVER (PARTITION BY j) / sum(v) OVER () AS expected FROM flat
"""

MODULARITY_AT_STORED_CELLS = f"""
WITH {DOC_TERM_CTE}
SELECT i, j, v AS observed, r * c / n AS expected, (n * v - r * c) / n AS excess
FROM cells JOIN row_totals USING (i) JOIN col_totals USING (j), grand
"""

COMPACT_MATRIX = """
SELECT dst, src, dense_rank() OVER (ORDER BY dst) - 1 AS i, dense_rank() OVER (ORDER BY src) - 1 AS j, v
FROM (SELECT dst, src, sum(weight) AS v FROM graph_edges WHERE isfinite(weight) GROUP BY ALL) WHERE v <> 0
"""

REORDER_MATRIX_BY_CLUSTER = f"""
WITH {DOC_TERM_CTE}
SELECT i, j, new_i, new_j, v FROM cells
JOIN (SELECT i, row_number() OVER (ORDER BY label NULLS LAST, i) - 1 AS new_i FROM docs) USING (i)
JOIN (SELECT j, row_number() OVER (ORDER BY label NULLS LAST, j) - 1 AS new_j FROM terms) USING (j)
"""
