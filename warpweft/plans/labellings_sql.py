"""DuckDB reference SQL for the queries in :mod:`warpweft.plans.labellings`."""

from warpweft.plans.shared_sql import DOC_TERM_CTE

# Both CTE templates compute each id's per-cluster scores and its highest-scoring cluster.
# ``scaled`` is the score multiplied by the matrix total.
_COL_SCORES_CTE = """
col_scores AS (
    SELECT j, g, n * coalesce(s, 0) - c * coalesce(mass, 0) AS scaled, scaled / n AS score
    FROM col_totals CROSS JOIN clusters CROSS JOIN grand
    LEFT JOIN (SELECT j, label AS g, sum(v) AS s FROM entries JOIN {labels} USING (i) GROUP BY ALL) USING (j, g)
    LEFT JOIN (SELECT l.label AS g, sum(r) AS mass FROM row_totals JOIN {labels} l USING (i) GROUP BY ALL) USING (g)
),
best_cols AS (
    SELECT j, g AS label, score FROM col_scores
    QUALIFY row_number() OVER (PARTITION BY j ORDER BY score DESC, g DESC) = 1
)
"""
_ROW_SCORES_CTE = """
row_scores AS (
    SELECT i, g, n * coalesce(s, 0) - r * coalesce(mass, 0) AS scaled, scaled / n AS score
    FROM row_totals CROSS JOIN clusters CROSS JOIN grand
    LEFT JOIN (SELECT i, label AS g, sum(v) AS s FROM entries JOIN {labels} USING (j) GROUP BY ALL) USING (i, g)
    LEFT JOIN (SELECT l.label AS g, sum(c) AS mass FROM col_totals JOIN {labels} l USING (j) GROUP BY ALL) USING (g)
),
best_rows AS (
    SELECT i, g AS label, score FROM row_scores
    QUALIFY row_number() OVER (PARTITION BY i ORDER BY score DESC, g DESC) = 1
)
"""
_GIVEN_LABEL_SCORES_CTE = f"{DOC_TERM_CTE}, {_COL_SCORES_CTE.format(labels='docs')}, {_ROW_SCORES_CTE.format(labels='terms')}"

_BLOCKS_CTE = """
blocks AS (
    SELECT row_label, col_label, coalesce(w, 0) AS weight, n,
        (n * coalesce(w, 0) - coalesce(row_mass * col_mass, 0)) / n AS excess
    FROM (SELECT a.g AS row_label, b.g AS col_label, n FROM clusters a, clusters b, grand)
    LEFT JOIN (SELECT row_label, col_label, sum(v) AS w FROM entries GROUP BY ALL) USING (row_label, col_label)
    LEFT JOIN (SELECT row_label, sum(v) AS row_mass FROM entries GROUP BY ALL) USING (row_label)
    LEFT JOIN (SELECT col_label, sum(v) AS col_mass FROM entries GROUP BY ALL) USING (col_label)
)
"""

ASSIGN_ROWS = f"WITH {_GIVEN_LABEL_SCORES_CTE} SELECT * FROM best_rows"

ASSIGN_COLS = f"WITH {_GIVEN_LABEL_SCORES_CTE} SELECT * FROM best_cols"

CLUSTER_SCORES = f"""
WITH {_GIVEN_LABEL_SCORES_CTE}
SELECT 'row' AS side, i AS id, list(score ORDER BY g) AS scores FROM row_scores GROUP BY i
UNION ALL SELECT 'col', j, list(score ORDER BY g) FROM col_scores GROUP BY j
"""

BLOCK_SUMMARY = f"WITH {DOC_TERM_CTE}, {_BLOCKS_CTE} SELECT row_label, col_label, weight, excess FROM blocks"

MODULARITY_CRITERION = f"""
WITH {DOC_TERM_CTE}, {_BLOCKS_CTE}
SELECT sum(excess) AS criterion, n AS total, sum(excess) / n AS modularity
FROM blocks WHERE row_label = col_label GROUP BY n
"""

COCLUSTER_PROFILE = f"""
WITH {DOC_TERM_CTE}, {_BLOCKS_CTE},
sizes AS (
    SELECT g, (SELECT count(*) FROM docs WHERE label = g) AS n_rows,
        (SELECT count(*) FROM terms WHERE label = g) AS n_cols,
        (SELECT count(*) FROM cells WHERE row_label = g AND col_label = g) AS filled
    FROM clusters
)
SELECT g AS label, n_rows, n_cols, filled AS cells, filled / nullif(n_rows * n_cols, 0) AS density, weight,
    excess / n AS modularity
FROM sizes JOIN blocks ON row_label = g AND col_label = g
"""

MISFILED_DOCUMENTS = f"""
WITH {DOC_TERM_CTE}, {_COL_SCORES_CTE.format(labels="docs")}, {_ROW_SCORES_CTE.format(labels="best_cols")}
SELECT i, docs.label, best_rows.label AS best_label, best_rows.score - row_scores.score AS gain
FROM docs JOIN best_rows USING (i) JOIN row_scores USING (i)
WHERE g = docs.label AND best_rows.score > row_scores.score
"""

CLASSIFY_UNLABELLED_DOCUMENTS = f"""
WITH {DOC_TERM_CTE}, training AS (SELECT * FROM docs WHERE label IS NOT NULL AND i % 5 <> 0),
{_COL_SCORES_CTE.format(labels="training")}, {_ROW_SCORES_CTE.format(labels="best_cols")}
SELECT i, docs.label IS NOT NULL AS held_out, best_rows.label AS predicted
FROM docs JOIN best_rows USING (i) WHERE i NOT IN (SELECT i FROM training)
"""
