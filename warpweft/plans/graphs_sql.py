"""DuckDB SQL equivalents of the queries in :mod:`warpweft.plans.graphs`."""

from warpweft.plans.shared_sql import DOC_TERM_CTE

_EDGES_CTE = """
known AS (SELECT id, label FROM graph_vertices WHERE label BETWEEN 0 AND 19),
edges AS (
    SELECT src, dst, weight, coalesce(s.label, 1) AS src_label, coalesce(d.label, 1) AS dst_label
    FROM graph_edges LEFT JOIN known s ON s.id = src LEFT JOIN known d ON d.id = dst WHERE isfinite(weight)
)
"""

BIPARTITE_GRAPH = f"""
WITH {DOC_TERM_CTE} SELECT j + (SELECT max(i) + 1 FROM docs) AS src, i AS dst, v AS weight FROM entries
"""

REVERSE_EDGES = f"""
WITH {_EDGES_CTE}
SELECT e.dst AS src, e.src AS dst, weight, e.dst_label AS src_label, e.src_label AS dst_label FROM edges e
"""

VERTEX_DEGREES = f"""
WITH {_EDGES_CTE}
SELECT id, coalesce(incoming, 0) AS in_degree, coalesce(outgoing, 0) AS out_degree
FROM (SELECT dst AS id, count(*) AS incoming FROM edges GROUP BY ALL)
FULL JOIN (SELECT src AS id, count(*) AS outgoing FROM edges GROUP BY ALL) USING (id)
"""

UPDATE_LABELS = """
WITH winners AS (
    SELECT id, label FROM label_updates WHERE label BETWEEN 0 AND 19
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ts DESC NULLS LAST, update_id DESC) = 1
)
SELECT id, coalesce(w.label, v.label) AS label, w.label IS NOT NULL AS updated
FROM graph_vertices v LEFT JOIN winners w USING (id)
"""

NEIGHBOR_LABEL_WEIGHTS = f"""
WITH {_EDGES_CTE},
sums AS (SELECT dst AS id, src_label AS g, sum(weight) AS w FROM edges GROUP BY ALL),
packed AS (
    SELECT id, list(coalesce(w, 0) ORDER BY g) AS weights
    FROM (SELECT id, unnest(range(20)) AS g FROM (SELECT DISTINCT id FROM sums)) LEFT JOIN sums USING (id, g)
    GROUP BY id
)
SELECT id, weights, (list_position(weights, list_max(weights)) - 1)::INT AS best_label FROM packed
"""

CUT_WEIGHT = f"""
WITH {_EDGES_CTE}
SELECT coalesce(sum(weight) FILTER (src_label <> dst_label), 0) AS cut_weight,
    count(*) FILTER (src_label <> dst_label) AS cut_edges, coalesce(sum(weight), 0) AS total_weight
FROM edges
"""

RANDOM_VERTEX_LABELS = f"""
WITH {_EDGES_CTE}
SELECT side, id, (('0x' || left(md5('42:' || side || ':' || id), 8))::BIGINT % 20)::INT AS label
FROM (SELECT 'words' AS side, src AS id FROM edges UNION SELECT 'docs', dst FROM edges)
"""
