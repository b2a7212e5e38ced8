"""Compare the predefined fit queries against dense brute-force reference fits of the same tables."""

import hashlib
import json
import math
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest

from tests.support.compare import fetch_rows, rows_of
from tests.support.dense import (
    Dense,
    index_labels_by_side,
    choose,
    load_doc_term_matrix,
    one_hot,
    reference_label_propagation,
    load_initial_term_labels,
)
from warpweft.clustering.sampled import SamplingSettings, fit_on_sample
from warpweft.functions.portable import hash_to_uniform
from warpweft.plans import fits, graphs
from warpweft.sources.tables import TableCatalog

DISTINCT_UPDATES_SQL = "(SELECT DISTINCT update_id, i, j, v FROM count_updates)"


def reference_fit(folder, **fit_kwargs):
    return load_doc_term_matrix(folder).fit(
        load_initial_term_labels(folder), 20, **fit_kwargs
    )


def test_fit_matches_reference(spark, folder):
    assert (
        index_labels_by_side(fits.cocluster_fit(spark, folder).collect())
        == reference_fit(folder).labels
    )


def test_block_method_matches_reference(spark, odd_tables):
    assert (
        index_labels_by_side(fits.cocluster_block_method(spark, odd_tables).collect())
        == reference_fit(odd_tables).labels
    )


def test_uncentred_fit_matches_reference(spark, folder):
    assert (
        index_labels_by_side(fits.cocluster_uncentred(spark, folder).collect())
        == reference_fit(folder, center=False).labels
    )


def test_convergence_history_matches_reference(spark, sample_tables):
    criteria = reference_fit(sample_tables).criteria
    iterations, values, deltas, converged = zip(
        *rows_of(fits.convergence_history(spark, sample_tables))
    )
    assert iterations == tuple(range(len(criteria)))
    assert values == pytest.approx(criteria)
    assert deltas[0] is None and deltas[1:] == pytest.approx(np.diff(criteria))
    assert converged == (False,) * (len(criteria) - 1) + (True,)


def test_resumed_fit_matches_uninterrupted_fit(spark, sample_tables):
    rows = fits.cocluster_resume_job(spark, sample_tables).collect()
    assert (
        index_labels_by_side(rows, "label_at_stop")
        == reference_fit(sample_tables, sweeps=2).labels
    )
    assert index_labels_by_side(rows) == reference_fit(sample_tables).labels


def read_report(folder):
    return json.loads((folder / "report.json").read_text())


def test_best_of_n_selects_run_with_highest_criterion(spark, sample_tables, tmp_path):
    rows = fits.cocluster_best_of_n(
        spark, sample_tables, output=str(tmp_path)
    ).collect()
    dense = load_doc_term_matrix(sample_tables)
    runs = [
        dense.fit(
            {row.id: row.start_labels[run] for row in rows if row.side == "col"}, 20
        )
        for run in range(5)
    ]
    best_run = int(np.argmax([run.final_criterion for run in runs]))
    assert {row.best_run for row in rows} == {best_run}
    assert index_labels_by_side(rows) == runs[best_run].labels
    assert read_report(tmp_path) == {
        "final_criteria": pytest.approx([run.final_criterion for run in runs])
    }


def test_choose_cluster_count_selects_k_with_highest_criterion(spark, folder):
    dense = load_doc_term_matrix(folder)
    initial_labels = load_initial_term_labels(folder)
    runs = {
        k: dense.fit({j: label % k for j, label in initial_labels.items()}, k)
        for k in (3, 4, 20)
    }
    best_k = max(runs, key=lambda k: runs[k].final_criterion)
    assert rows_of(fits.choose_cluster_count(spark, folder)) == [
        (
            k,
            len(run.criteria),
            pytest.approx(run.final_criterion / dense.a.sum()),
            k == best_k,
        )
        for k, run in runs.items()
    ]


def test_consensus_criterion_is_comparable_to_median_random_initialization(
    spark, sample_tables
):
    rows = fits.consensus_labels(spark, sample_tables).collect()
    dense = load_doc_term_matrix(sample_tables)
    random_inits = np.random.default_rng(0).integers(20, size=(5, len(dense.cols)))
    median_criterion = np.median(
        [
            dense.fit(dict(zip(dense.cols, init)), 20).final_criterion
            for init in random_inits
        ]
    )
    assert dense.criterion(index_labels_by_side(rows)) >= 0.98 * median_criterion
    assert all(1 / 9 <= row.stability <= 1 for row in rows)


def test_sampled_fit_approximates_full_fit_criterion(spark, folder, tmp_path):
    labels = index_labels_by_side(
        fits.cocluster_sampled_fit(spark, folder, output=str(tmp_path)).collect()
    )
    dense = load_doc_term_matrix(folder)
    assert dense.criterion(labels) >= 0.9 * reference_fit(folder).final_criterion
    assert 0 < read_report(tmp_path)["sampled_rows"] < len(dense.rows) / 2
    assert read_report(tmp_path)["modularity"] == pytest.approx(
        dense.criterion(labels) / dense.a.sum()
    )


def run_sampled_fit(spark, folder, **sampling_kwargs):
    catalog = TableCatalog(spark, folder)
    return fit_on_sample(
        catalog.doc_term_matrix(),
        fits.SETTINGS,
        catalog.term_labels(),
        SamplingSettings(**sampling_kwargs),
    )


def test_sampled_fit_approximates_full_fit_criterion_across_seeds(spark, sample_tables):
    dense = load_doc_term_matrix(sample_tables)
    full_criterion = reference_fit(sample_tables).final_criterion
    for seed in range(10):
        model = run_sampled_fit(spark, sample_tables, seed=seed).model
        assert (
            dense.criterion(index_labels_by_side(model.labels.collect()))
            >= 0.9 * full_criterion
        )


def test_sampling_stops_when_holdout_criterion_plateaus(
    spark, sample_tables, either_budget
):
    result = run_sampled_fit(spark, sample_tables, seed=5)
    dense = load_doc_term_matrix(sample_tables)
    (scaled_matrix, scale), draws = dense.scaled(), hash_to_uniform(
        np.array(dense.rows), 5
    )
    labels = [load_initial_term_labels(sample_tables).get(j) for j in dense.cols]
    holdout_criteria = []
    fraction = 0.05
    while (
        len(holdout_criteria) < 2
        or holdout_criteria[-1] - holdout_criteria[-2] > 0.1 * holdout_criteria[-1]
    ):
        row_scores, sample_mask = scaled_matrix @ one_hot(labels, 20), draws < (
            fraction := min(2 * fraction, 0.4)
        )
        holdout_criteria.append(row_scores[draws > 0.9].max(axis=1).sum() / scale)
        col_scores = Dense.of(dense.a[sample_mask]).scaled()[0].T @ one_hot(
            choose(row_scores[sample_mask]), 20
        )
        labels = np.where(
            col_scores.max(axis=1) > 0, choose(col_scores), labels
        ).tolist()

    assert (
        result.probe_criteria == pytest.approx(holdout_criteria)
        and result.sampled_rows == sample_mask.sum()
    )
    expected = dense.fit(
        dict(zip(dense.cols, labels)), 20, sweeps=result.model.progress.sweeps
    )
    assert index_labels_by_side(result.model.labels.collect()) == expected.labels


def test_tf_idf_weighted_fit_matches_reference(spark, folder):
    dense = load_doc_term_matrix(folder)
    rows = fits.weight_then_cocluster_job(spark, folder).collect()
    dense.a = dense.a.clip(min=0) * np.log(
        len(dense.rows) / (dense.a > 0).sum(0).clip(min=1)
    )
    dense.a /= np.linalg.norm(dense.a, axis=1, keepdims=True).clip(min=1e-300)
    expected = dense.fit(load_initial_term_labels(folder), 20).labels
    assert index_labels_by_side(rows, "weight") == pytest.approx(
        dict(zip(expected, [*dense.a.sum(1), *dense.a.sum(0)]))
    )
    assert index_labels_by_side(rows) == expected


def test_per_corpus_fit_matches_independent_fits(spark, folder):
    dense = load_doc_term_matrix(folder)
    corpus_by_doc = dict(fetch_rows(folder, "SELECT i, corpus FROM corpus_docs"))
    expected = []
    for corpus in set(corpus_by_doc.values()):
        row_indices = [
            idx for idx, i in enumerate(dense.rows) if corpus_by_doc[i] == corpus
        ]
        submatrix = Dense(
            dense.a[row_indices], [dense.rows[idx] for idx in row_indices], dense.cols
        )
        if submatrix.a.sum() == 0:
            expected += [(i, corpus, None, None) for i in submatrix.rows]
        else:
            corpus_fit = submatrix.fit(load_initial_term_labels(folder), 20)
            expected += [
                (i, corpus, label, len(corpus_fit.criteria))
                for i, label in corpus_fit.rows.items()
            ]
    assert rows_of(fits.cocluster_per_corpus(spark, folder)) == sorted(expected)


def test_raw_document_fit_matches_reference(spark, folder):
    term_counts = {
        doc_id: Counter(
            "".join(chars)
            for is_word, chars in groupby((text or "").lower(), str.isalpha)
            if is_word
        )
        for doc_id, text in fetch_rows(folder, "SELECT doc_id, text FROM documents")
    }
    doc_frequency = Counter(term for terms in term_counts.values() for term in terms)
    vocabulary = {
        term: j
        for j, term in enumerate(
            sorted(term for term in doc_frequency if doc_frequency[term] >= 5)
        )
    }
    entries = [
        (i, vocabulary.get(term), n)
        for i, terms in term_counts.items()
        for term, n in terms.items()
    ]
    initial_labels = {
        j: int(hashlib.md5(f"42:{j}".encode()).hexdigest()[:8], 16) % 4
        for j in vocabulary.values()
    }
    expected = Dense.from_entries(entries, term_counts, vocabulary.values()).fit(
        initial_labels, 4
    )
    assert dict(fits.cocluster_documents(spark, folder).collect()) == expected.rows


def load_purchases(folder):
    purchases = fetch_rows(
        folder,
        """SELECT o_custkey, l_partkey, l_quantity FROM orders JOIN lineitem ON o_orderkey = l_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)""",
    )
    purchased_pairs = {purchase[:2] for purchase in purchases}
    return purchased_pairs, Dense.from_entries(
        purchases, *map(set, zip(*purchased_pairs))
    )


def test_recommendations_match_reference(spark, tables):
    purchased_pairs, dense = load_purchases(tables)
    fitted = dense.fit(
        {
            j: int(hashlib.md5(f"42:{j}".encode()).hexdigest()[:8], 16) % 20
            for j in dense.cols
        },
        20,
    )
    buyer_counts = Counter(
        j for i, j in purchased_pairs if fitted.rows[i] == fitted.cols[j]
    )
    expected = []
    for i, label in fitted.rows.items():
        candidates = sorted(
            (-buyer_counts[j], j)
            for j in dense.cols
            if fitted.cols[j] == label and (i, j) not in purchased_pairs
        )
        expected += [
            (i, rank, j, label, buyer_counts[j])
            for rank, (_, j) in enumerate(candidates[:10], 1)
        ]
    assert rows_of(fits.recommend_parts_job(spark, tables)) == expected


def test_customer_part_fit_matches_reference(spark, odd_tables):
    _, dense = load_purchases(odd_tables)
    rows = (
        fits.cocluster_customers_parts(spark, odd_tables)
        .replace({"customer": "row", "part": "col"})
        .collect()
    )
    assert (
        index_labels_by_side(rows)
        == dense.fit(
            {row.id: row.start_label for row in rows if row.side == "col"}, 20
        ).labels
    )


def test_refit_after_updates_matches_reference(spark, odd_tables):
    dense = load_doc_term_matrix(odd_tables)
    previous_fit = reference_fit(odd_tables)
    dense.a += load_doc_term_matrix(odd_tables, DISTINCT_UPDATES_SQL).a
    rows = fits.refit_after_updates(spark, odd_tables).collect()
    assert index_labels_by_side(rows, "old_label") == previous_fit.labels
    assert (
        index_labels_by_side(rows, "new_label")
        == dense.fit(previous_fit.cols, 20).labels
    )


def test_saved_model_predictions_match_reference(spark, odd_tables):
    dense = load_doc_term_matrix(odd_tables)
    updates = load_doc_term_matrix(odd_tables, DISTINCT_UPDATES_SQL)
    centred = dense.a.sum() * updates.a - np.outer(updates.a.sum(1), dense.a.sum(0))
    labels = dict(
        zip(
            updates.rows,
            choose(
                centred @ one_hot(list(reference_fit(odd_tables).cols.values()), 20)
            ),
        )
    )
    from_clause = "count_updates JOIN corpus_docs USING (i) JOIN corpus_terms USING (j)"
    updated_docs = fetch_rows(
        odd_tables, f"SELECT DISTINCT i FROM {from_clause} WHERE isfinite(v)"
    )
    assert rows_of(fits.model_save_and_predict_job(spark, odd_tables)) == sorted(
        (i, labels[i]) for (i,) in updated_docs
    )


def test_top_terms_match_reference(spark, folder):
    fitted = reference_fit(folder)
    term_by_id = dict(fetch_rows(folder, "SELECT j, term FROM corpus_terms"))
    expected = []
    for cluster in range(20):
        ranked_ids = sorted(
            (j for j in fitted.cols if fitted.cols[j] == cluster),
            key=lambda j: (-fitted.col_scores[j], j),
        )
        expected += [
            (cluster, rank, j, term_by_id[j], pytest.approx(fitted.col_scores[j]))
            for rank, j in enumerate(ranked_ids[:10], 1)
        ]
    assert rows_of(fits.top_terms_per_cluster(spark, folder)) == expected


def test_quality_scores_match_reference(spark, odd_tables, tmp_path):
    clusters = reference_fit(odd_tables).rows
    categories = fetch_rows(
        odd_tables, "SELECT i, label FROM corpus_docs WHERE label BETWEEN 0 AND 19"
    )
    pairs = [(clusters[i], category) for i, category in categories]
    n, (predicted_labels, true_labels) = len(pairs), zip(*pairs)

    def entropy(values):
        return -sum(
            count / n * math.log(count / n) for count in Counter(values).values()
        )

    purity = (
        sum(
            max(
                Counter(
                    category for label, category in pairs if label == cluster
                ).values()
            )
            for cluster in set(predicted_labels)
        )
        / n
    )
    nmi = 2 - 2 * entropy(pairs) / (entropy(predicted_labels) + entropy(true_labels))
    pair_confusion = Counter(
        (a[0] == b[0], a[1] == b[1]) for a, b in combinations(pairs, 2)
    )
    tp = pair_confusion[True, True]
    fp = pair_confusion[True, False]
    fn = pair_confusion[False, True]
    tn = pair_confusion[False, False]
    denominator = (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    ari = 2 * (tp * tn - fp * fn) / denominator
    scores = fits.fit_quality_scores(
        spark, odd_tables, output=f"{tmp_path}/counts"
    ).first()
    assert tuple(scores) == pytest.approx((n, purity, nmi, ari))
    assert {
        row[:2]: row[2] for row in spark.read.parquet(f"{tmp_path}/counts").collect()
    } == Counter(pairs)


def load_graph(folder):
    edges = fetch_rows(
        folder, "SELECT src, dst, weight FROM graph_edges WHERE isfinite(weight)"
    )
    vertex_labels = fetch_rows(
        folder,
        "SELECT id, CASE WHEN label BETWEEN 0 AND 19 THEN label ELSE 1 END FROM graph_vertices",
    )
    return edges, {vertex: 1 for edge in edges for vertex in edge[:2]} | dict(
        vertex_labels
    )


def test_label_propagation_matches_reference(spark, folder):
    expected = reference_label_propagation(*load_graph(folder), k=20, sweeps=31)[-1]
    assert rows_of(graphs.graph_label_propagation(spark, folder)) == sorted(
        expected.items()
    )


def test_label_propagation_from_random_word_labels_matches_reference(spark, odd_tables):
    edges, labels = load_graph(odd_tables)
    word_labels_df = (
        graphs.random_vertex_labels(spark, odd_tables)
        .filter("side = 'words'")
        .drop("side")
    )
    expected = reference_label_propagation(
        edges, labels | dict(word_labels_df.collect()), k=20, sweeps=31
    )[-1]
    assert rows_of(
        graphs.graph_propagation_from_random_words(spark, odd_tables)
    ) == sorted(expected.items())


def test_graph_job_writes_label_file_and_refuses_to_overwrite(spark, folder, tmp_path):
    (edges, labels), path = load_graph(folder), tmp_path / "labels"
    rows = rows_of(graphs.graph_to_label_file_job(spark, folder, output=str(path)))
    initial_labels = {
        vertex: label for vertex, label, _, _ in rows if label is not None
    }
    final_labels = sorted(
        reference_label_propagation(edges, labels | initial_labels, k=20, sweeps=31)[
            -1
        ].items()
    )

    assert (
        initial_labels.keys() == {src for src, _, _ in edges}
        and len(set(initial_labels.values())) > 1
    )
    assert rows == [
        (v, initial_labels.get(v), label, n if v < 2**40 else None)
        for n, (v, label) in enumerate(final_labels)
    ]
    output_text = "".join(part.read_text() for part in sorted(path.glob("part-*")))
    assert output_text == "".join(
        f"{label}\n" for vertex, label in final_labels if vertex < 2**40
    )
    with pytest.raises(FileExistsError):
        graphs.graph_to_label_file_job(spark, folder, output=str(path))


def test_cut_history_matches_reference(spark, folder):
    edges, labels = load_graph(folder)
    states = reference_label_propagation(edges, labels, k=20, sweeps=31)
    assert rows_of(graphs.graph_cut_history(spark, folder)) == [
        (
            n,
            sum(w for src, dst, w in edges if after[src] != after[dst]),
            sum(after[v] != before[v] for v in after),
        )
        for n, (before, after) in enumerate(zip(states, states[1:]))
    ]
