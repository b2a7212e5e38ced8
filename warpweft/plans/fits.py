"""Queries that fit, evaluate and apply co-clusterings of documents and terms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from warpweft.clustering import kmeans, restarts
from warpweft.clustering.estimator import CoClusteringModel, ModularityCoClustering
from warpweft.clustering.grouped import fit_per_group
from warpweft.clustering.model import CoClustering, fit
from warpweft.clustering.recommendation import recommend
from warpweft.clustering.resumable import fit_resumably
from warpweft.clustering.sampled import fit_on_sample
from warpweft.clustering.settings import FitSettings, Method
from warpweft.clustering.starts import random_labels
from warpweft.clustering.sweeps import SweepRunner, to_single_run_labels
from warpweft.clustering.topic_tree import fit_topic_tree
from warpweft.frames import union_with_side_column, union_all
from warpweft.jobs.matrix_file import StartedFit
from warpweft.matrix import SparseMatrix
from warpweft.operators.algebra import row_sums
from warpweft.operators.coherence import cluster_coherence
from warpweft.operators.quality import agreement_scores, build_contingency_table
from warpweft.operators.updates import apply_updates, update_matrix
from warpweft.operators.weighting import tf_idf
from warpweft.sources.builders import build_document_term_matrix, build_purchase_matrix
from warpweft.sources.matrix_text import check_lines
from warpweft.sources.tables import N_CLUSTERS, TableCatalog
from warpweft.storage import checkpoint, new_temp_path, write_json, write_table

SETTINGS = FitSettings(N_CLUSTERS)


def _fit_from_given_labels(
    tables: TableCatalog, settings: FitSettings = SETTINGS
) -> CoClustering:
    return fit(tables.doc_term_matrix(), settings, tables.term_labels())


def _load_purchase_matrix(tables: TableCatalog) -> SparseMatrix:
    orders = tables.read("orders").toDF("order", "customer")
    return build_purchase_matrix(
        orders, tables.read("lineitem").toDF("order", "product", "quantity")
    )


def random_col_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a reproducible random initial cluster to every term."""
    return random_labels(
        TableCatalog(spark, sf_dir).term_labels(), N_CLUSTERS
    ).withColumnRenamed("id", "j")


def kmeans_col_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute initial term labels by running k-means on the columns of the modularity matrix."""
    matrix = TableCatalog(spark, sf_dir).doc_term_matrix()
    return kmeans.kmeans_col_labels(matrix, N_CLUSTERS).withColumnRenamed("id", "j")


def cocluster_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit twenty co-clusters of documents and terms, initialised from the input term labels."""
    return _fit_from_given_labels(TableCatalog(spark, sf_dir)).labels


def cocluster_block_method(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``cocluster_fit`` with all labels kept distributed, as for a vocabulary too large to broadcast."""
    return _fit_from_given_labels(
        TableCatalog(spark, sf_dir), replace(SETTINGS, method=Method.BLOCK)
    ).labels


def cocluster_uncentred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit without centring, for input that is already weighted."""
    return _fit_from_given_labels(
        TableCatalog(spark, sf_dir), replace(SETTINGS, center=False)
    ).labels


def convergence_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the objective value after each sweep, and whether the fit converged."""
    tables = TableCatalog(spark, sf_dir)
    with SweepRunner(
        tables.doc_term_matrix(), to_single_run_labels(tables.term_labels()), SETTINGS
    ) as runner:
        runner.finish()
    return runner.progress[0, 0].history(spark)


def cocluster_resume_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a fit after two sweeps and resume it from its saved state. Return the intermediate and final labels."""
    tables = TableCatalog(spark, sf_dir)
    fit_args = (
        tables.doc_term_matrix(),
        SETTINGS,
        tables.term_labels(),
        new_temp_path(spark, "resumable-fit"),
    )
    labels_at_stop = fit_resumably(*fit_args, halt_after=2).labels.withColumnRenamed(
        "label", "label_at_stop"
    )
    return labels_at_stop.join(fit_resumably(*fit_args).labels, ["side", "id"])


def cocluster_best_of_n(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the best of five randomly initialised fits, and report each run's final objective value."""
    best = restarts.best_of(
        TableCatalog(spark, sf_dir).doc_term_matrix(), SETTINGS, runs=5
    )
    write_json(
        spark,
        f"{output or new_temp_path(spark, 'restarts')}/report.json",
        {"final_criteria": best.criteria},
    )
    all_labels = union_with_side_column(
        row=best.model.rows, col=best.model.cols.join(best.starts, "id")
    )
    return all_labels.select(
        "side",
        "id",
        col("labels").alias("start_labels"),
        lit(best.run).alias("best_run"),
        "label",
    )


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the final modularity for 3, 4 and 20 clusters."""
    tables = TableCatalog(spark, sf_dir)
    return restarts.compare_cluster_counts(
        tables.doc_term_matrix(), SETTINGS, [3, 4, 20], tables.term_labels()
    )


def consensus_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's and term's consensus cluster across nine random restarts, and its vote share."""
    return restarts.consensus(
        TableCatalog(spark, sf_dir).doc_term_matrix(), SETTINGS, runs=9
    )


def cocluster_sampled_fit(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit on progressively larger document samples, then label all documents. Report the sample size and modularity."""
    tables = TableCatalog(spark, sf_dir)
    model, sampled_rows, _ = fit_on_sample(
        tables.doc_term_matrix(), SETTINGS, tables.term_labels()
    )
    report = {"sampled_rows": sampled_rows, "modularity": model.progress.modularity}
    write_json(
        spark, f"{output or new_temp_path(spark, 'sampled-fit')}/report.json", report
    )
    return model.labels


def cocluster_per_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each corpus independently."""
    tables = TableCatalog(spark, sf_dir)
    groups = tables.read("corpus_docs").selectExpr("i AS id", "corpus AS group")
    labels = fit_per_group(
        tables.doc_term_matrix(), groups, SETTINGS, tables.term_labels()
    )
    return labels.toDF("i", "corpus", "label", "sweeps")


def cocluster_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a document-term matrix from raw text and group the documents into four clusters."""
    documents = TableCatalog(spark, sf_dir).read("documents").toDF("id", "text")
    matrix, _ = build_document_term_matrix(documents, min_documents=5)
    return fit(matrix, FitSettings(k=4)).rows.selectExpr("id AS doc_id", "label")


def cocluster_customers_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Co-cluster customers and parts by purchased quantity."""
    matrix = _load_purchase_matrix(TableCatalog(spark, sf_dir))
    initial_labels = random_labels(matrix.cols.ids, N_CLUSTERS)
    return StartedFit(fit(matrix, SETTINGS, initial_labels), initial_labels).labels(
        "customer", "part"
    )


def recommend_parts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend to each customer the ten most popular parts in their segment that they have not bought."""
    matrix = _load_purchase_matrix(TableCatalog(spark, sf_dir))
    return recommend(matrix, fit(matrix, SETTINGS), 10).toDF(
        "custkey", "rank", "partkey", "label", "buyers"
    )


def weight_then_cocluster_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit on TF-IDF weights instead of raw counts. Return each document's and term's label and total weight."""
    tables = TableCatalog(spark, sf_dir)
    matrix = tf_idf(tables.doc_term_matrix())
    model = fit(matrix, SETTINGS, tables.term_labels())
    all_labels = union_with_side_column(
        row=model.rows.join(row_sums(matrix), "id"), col=model.cols
    )
    return all_labels.selectExpr("side", "id", "total AS weight", "label")


def kmeans_restarts_model_job(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a reusable model on the wide text matrix, initialised from the best of three k-means runs.

    The estimator is saved and reloaded before the fit, and the model after it. The report lists each run's cost and
    the number of rows whose prediction differs between the fitted and reloaded models.
    """
    tables = TableCatalog(spark, sf_dir)
    output_dir = output or new_temp_path(spark, "kmeans-model")
    shape = tables.text_shape("wide")
    entries = checkpoint(check_lines(tables.text_lines("wide"), shape).accepted)
    ModularityCoClustering(
        k=N_CLUSTERS, shape=shape, initMode="kmeans", kmeansRuns=3
    ).save(f"{output_dir}/settings")
    fitted_model = ModularityCoClustering.load(f"{output_dir}/settings").fit(entries)
    fitted_model.save(f"{output_dir}/model")
    loaded_model = CoClusteringModel.load(f"{output_dir}/model")
    kmeans_runs = fitted_model.kmeans

    fitted_preds, loaded_preds = (
        model.transform(entries).drop("score") for model in (fitted_model, loaded_model)
    )
    report = {
        "kmeans_costs": kmeans_runs.costs,
        "changed_predictions": loaded_preds.exceptAll(fitted_preds).count(),
    }
    write_json(spark, f"{output_dir}/report.json", report)
    run_labels = union_all(
        labels.withColumn("run", lit(run))
        for run, labels in enumerate(kmeans_runs.labels)
    )
    initial_labels = run_labels.groupBy("id").agg(
        expr("sort_array(collect_list((run, label))).label AS kmeans_labels")
    )
    all_labels = union_with_side_column(
        row=loaded_model.result.rows,
        col=loaded_model.result.cols.join(initial_labels, "id"),
    )
    return all_labels.select(
        "side", "id", "kmeans_labels", lit(kmeans_runs.best).alias("best_run"), "label"
    )


def refit_after_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels before and after the count updates. The second fit is warm-started from the first."""
    tables = TableCatalog(spark, sf_dir)
    old_model = _fit_from_given_labels(tables)
    new_model = fit(
        apply_updates(tables.doc_term_matrix(), tables.read("count_updates")),
        SETTINGS,
        old_model.cols,
    )
    return old_model.labels.toDF("side", "id", "old_label").join(
        new_model.labels.toDF("side", "id", "new_label"), ["side", "id"]
    )


def model_save_and_predict_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict labels for incoming documents with a saved and reloaded model, without refitting."""
    tables = TableCatalog(spark, sf_dir)
    path = new_temp_path(spark, "model")
    _fit_from_given_labels(tables).save(path)

    model = CoClustering.load(spark, path)
    incoming_docs = update_matrix(
        tables.read("count_updates"), model.rows.select("id"), model.cols.select("id")
    )
    return model.predict(incoming_docs.entries).selectExpr("id AS i", "label")


def top_terms_per_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most characteristic terms of each fitted cluster."""
    tables = TableCatalog(spark, sf_dir)
    top_terms = (
        _fit_from_given_labels(tables).top_columns(10).withColumnRenamed("id", "j")
    )
    # Safe to broadcast: at most ten rows for each of the twenty clusters.
    named_terms = (
        tables.read("corpus_terms").select("j", "term").join(broadcast(top_terms), "j")
    )
    return named_terms.select("label", "rank", "j", "term", "score")


def term_cluster_coherence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fitted cluster's top ten terms and their coherence (document co-occurrence relative to chance)."""
    tables = TableCatalog(spark, sf_dir)
    top_terms = _fit_from_given_labels(tables).top_columns(10)
    return cluster_coherence(
        tables.doc_term_matrix(), top_terms, N_CLUSTERS
    ).withColumnRenamed("ids", "terms")


def topic_tree_job(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit and save a topic tree, which needs no cluster count. Return each document's and term's position in it."""
    tree = fit_topic_tree(TableCatalog(spark, sf_dir).doc_term_matrix())
    return tree.save(output or new_temp_path(spark, "topics")).members


def fit_quality_scores(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate the fitted clusters against the editor-assigned categories, and write the contingency table."""
    tables = TableCatalog(spark, sf_dir)
    contingency_table = build_contingency_table(
        _fit_from_given_labels(tables).rows, tables.doc_labels()
    )
    return agreement_scores(
        write_table(contingency_table, output or new_temp_path(spark, "contingency"))
    )
