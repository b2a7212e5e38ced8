"""DuckDB reference implementations of some of the queries, run against views named after the tables.

They cover the columns that do not depend on a learned model. The tests compare the Spark results against them.
"""

QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

LICENSE_NAME_PLACES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""

ARCHIVE_RECORDS = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) & 31)
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""

BENCHMARK_CONTAINMENT = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT is_item, id, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM (SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    QUALIFY len(shingle) = 5
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
"""

BENCHMARK_NEIGHBOURS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS own, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ) AS terms
    FROM texts
),
corpus AS (SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM split WHERE NOT is_item AND len(terms) > 0),
counted AS (
    SELECT is_item, id, own, n, term, count(*) AS tf
    FROM (SELECT is_item, id, own, len(terms) AS n, unnest(terms) AS term FROM split) GROUP BY ALL
),
gains AS (
    SELECT id AS doc_id, own AS doc, term,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))) AS gain
    FROM counted, corpus WHERE NOT is_item
),
scores AS (
    SELECT id AS item_id, own, doc_id, doc, sum(tf * gain)::BIGINT AS score
    FROM counted JOIN gains USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY own ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [2, 3, 1][1 + row_number() OVER (ORDER BY source NULLS LAST) % 3] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER sooner - source_size))
        / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS words_per_weight
    FROM sources WINDOW sooner AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
),
targets AS (SELECT *, least(2 * source_size, weight * max(words_per_weight) OVER ()) AS target FROM levels)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""

EMBEDDING_CLUSTERS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (SELECT vec_id, unnest(range(64)) AS place, unnest(point)::HUGEINT AS x FROM vectors),
starts AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster FROM vectors QUALIFY cluster < 8
),
centroids(step, cluster, place, y) AS (
    SELECT 0, cluster, place, x FROM starts JOIN components USING (vec_id)
    UNION ALL
    SELECT step + 1, cluster, place, coalesce((total - (total % n + n) % n) // n, y)
    FROM centroids LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n
        FROM components JOIN (
            SELECT vec_id, cluster FROM components JOIN centroids USING (place) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - y) * (x - y)), cluster) = 1
        ) USING (vec_id)
        GROUP BY cluster, place
    ) USING (cluster, place)
    WHERE step < 10
),
final AS (FROM centroids WHERE step = 10),
assigned AS (
    SELECT vec_id, cluster, sum((x - y) * (x - y)) AS distance
    FROM components JOIN final USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
digests AS (SELECT cluster, sha256(string_agg(y, ',' ORDER BY place)) AS centroid_sha256 FROM final GROUP BY cluster)
SELECT vec_id, cluster::INT AS cluster, distance::BIGINT AS distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia, sum(distance) OVER ()::BIGINT AS inertia,
    centroid_sha256
FROM assigned JOIN digests USING (cluster)
"""
