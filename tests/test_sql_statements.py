"""Compare every query that has a SQL equivalent against DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql, get_physical_plan, query_name
from warpweft.plans import (
    fits,
    fits_sql,
    graphs,
    graphs_sql,
    labellings,
    labellings_sql,
    matrices,
    matrices_sql,
    text_files,
    text_files_sql,
)

QUERY_SQL_PAIRS = [
    (fits.random_col_labels, fits_sql.RANDOM_COL_LABELS),
    (labellings.assign_rows, labellings_sql.ASSIGN_ROWS),
    (labellings.assign_cols, labellings_sql.ASSIGN_COLS),
    (labellings.cluster_scores, labellings_sql.CLUSTER_SCORES),
    (labellings.block_summary, labellings_sql.BLOCK_SUMMARY),
    (labellings.modularity_criterion, labellings_sql.MODULARITY_CRITERION),
    (labellings.cocluster_profile, labellings_sql.COCLUSTER_PROFILE),
    (labellings.misfiled_documents, labellings_sql.MISFILED_DOCUMENTS),
    (
        labellings.classify_unlabelled_documents,
        labellings_sql.CLASSIFY_UNLABELLED_DOCUMENTS,
    ),
    (matrices.row_slice, matrices_sql.ROW_SLICE),
    (matrices.scale_matrix, matrices_sql.SCALE_MATRIX),
    (matrices.transpose_matrix, matrices_sql.TRANSPOSE_MATRIX),
    (matrices.sparse_row_vectors, matrices_sql.SPARSE_ROW_VECTORS),
    (matrices.vectors_to_entries, matrices_sql.VECTORS_TO_ENTRIES),
    (matrices.indicator_matrix, matrices_sql.INDICATOR_MATRIX),
    (matrices.labels_from_indicator, matrices_sql.LABELS_FROM_INDICATOR),
    (matrices.col_sums, matrices_sql.COL_SUMS),
    (matrices.row_sums, matrices_sql.ROW_SUMS),
    (matrices.matrix_stats, matrices_sql.MATRIX_STATS),
    (matrices.row_argmax, matrices_sql.ROW_ARGMAX),
    (matrices.matrix_trace, matrices_sql.MATRIX_TRACE),
    (matrices.matrix_add, matrices_sql.MATRIX_ADD),
    (matrices.matrix_product, matrices_sql.MATRIX_PRODUCT),
    (matrices.two_step_term_links, matrices_sql.TWO_STEP_TERM_LINKS),
    (matrices.matrix_times_indicator, matrices_sql.MATRIX_TIMES_INDICATOR),
    (matrices.independence_matrix, matrices_sql.INDEPENDENCE_MATRIX),
    (matrices.modularity_at_stored_cells, matrices_sql.MODULARITY_AT_STORED_CELLS),
    (matrices.compact_matrix, matrices_sql.COMPACT_MATRIX),
    (matrices.reorder_matrix_by_cluster, matrices_sql.REORDER_MATRIX_BY_CLUSTER),
    (text_files.validate_matrix_lines, text_files_sql.VALIDATE_MATRIX_LINES),
    (text_files.dense_row_vectors, text_files_sql.DENSE_ROW_VECTORS),
    (text_files.write_matrix_text, text_files_sql.WRITE_MATRIX_TEXT),
    (text_files.write_label_file, text_files_sql.WRITE_LABEL_FILE),
    (graphs.bipartite_graph, graphs_sql.BIPARTITE_GRAPH),
    (graphs.reverse_edges, graphs_sql.REVERSE_EDGES),
    (graphs.vertex_degrees, graphs_sql.VERTEX_DEGREES),
    (graphs.update_labels, graphs_sql.UPDATE_LABELS),
    (graphs.neighbor_label_weights, graphs_sql.NEIGHBOR_LABEL_WEIGHTS),
    (graphs.cut_weight, graphs_sql.CUT_WEIGHT),
    (graphs.random_vertex_labels, graphs_sql.RANDOM_VERTEX_LABELS),
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS, ids=query_name)
def test_query_matches_sql(spark, tables, query, sql):
    result = query(spark, tables)
    plan = get_physical_plan(result)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result, sql, tables)
