import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.texts import (
    ascii_lower,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)
from tests.support.compare import get_physical_plan
from warpweft.frames import create_small_df
from warpweft.llm import anchors, components, queries
from warpweft.llm.simhash import drop_near_duplicates, near_duplicate_groups
from warpweft.session import session_settings


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(1, len(tokens) - 3))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    component_of = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_of[src]:
            merged = component_of[src] | component_of[dst]
            component_of.update(dict.fromkeys(merged, merged))
    return component_of


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_dedup(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    component_of = reference_components(fingerprints, find_close_pairs(fingerprints, 4))
    return [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in doc_fingerprints
                    if other_fp in component_of[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


ROWS = (
    make_edge_case_rows()
    + [
        (300 - n, f"{generate_text('shared', 500)} {generate_text(n, n)}")
        for n in range(30)
    ]
    + [(None, "one")]
)


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    actual = near_duplicate_groups(table(spark, ROWS)).collect()
    assert sort_rows(
        (i, fp % 2**64, min_id) for i, fp, min_id in actual
    ) == sort_rows(reference_dedup(ROWS))
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    docs_df = table(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    min_id_by_fp = {fp: min_id for _, fp, min_id in reference_dedup(ROWS)}
    component_of = reference_components(min_id_by_fp, find_close_pairs(min_id_by_fp, 4))
    actual = [
        (row.doc_id, min(component_of[fingerprint(row.text)]))
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        {(min_id_by_fp[fp], min(component_of[fp])) for fp in min_id_by_fp}
    )


def test_dedup_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        spark.range(50).selectExpr("id AS doc_id", "md5(string(id % 20)) AS text")
    )
    assert "Exchange hash" not in get_physical_plan(deduped_df) and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == list(range(20))


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_anchors_preserve_connectivity_when_skewed_buckets_are_tiled(
    spark, monkeypatch, distance
):
    for name, value in {
        "_TILE_RESIDENTS": 40,
        "_TILE_VISITORS": 100,
        "_CENSUS_ONE_IN": 2,
    }.items():
        monkeypatch.setattr(anchors, name, value)
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return (value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))) - 2**63

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        flip_bits(centre, n_bits)
        for centre in centres
        for n_bits in (0, distance, distance + 1)
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randrange(5), range(28, 64)) for _ in range(500)
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        edges = anchors.link_fingerprints(
            create_small_df(spark, zip(fingerprints), "fingerprint long"), distance
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200))]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = dict(
            components.connected_components(
                create_small_df(spark, edges, components.LINK_SCHEMA)
            ).collect()
        )
    assert roots == dict.fromkeys(path, 0) | dict.fromkeys([999, *range(100, 200)], 100)


def test_contract_merges_parents_of_child_split_across_chunks(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 1)
    batches = [pa.record_batch({"child": [9], "parent": [parent]}) for parent in (1, 2)]
    assert {"child": 2, "parent": 1} in pa.Table.from_batches(
        components.contract(batches)
    ).to_pylist()


def test_query_matches_brute_force(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    expected = [
        (i, f"{fp:016x}", min_id)
        for i, fp, min_id in reference_dedup(zip(docs["doc_id"], docs["text"]))
    ]
    assert sort_rows(
        queries.simhash_components(spark, sample_tables).collect()
    ) == sort_rows(expected)
