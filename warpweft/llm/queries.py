"""Predefined queries with signature ``(spark, sf_dir)``. Each applies one operator to a full table from ``tables``.

Queries that write files create new directories under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    every,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    try_sum,
    when,
)

from warpweft.frames import create_small_df
from warpweft.llm.bpe import BpeCodec
from warpweft.llm.centroids import Centroids
from warpweft.llm.columns import is_held_out
from warpweft.llm.decontamination import find_contamination
from warpweft.llm.files import read_tokenizer
from warpweft.llm.language_id import LanguageBloomFilters
from warpweft.llm.language_model import score_texts
from warpweft.llm.lexical_search import search
from warpweft.llm.license_templates import BASE_NAME_TEMPLATES, TEMPLATES
from warpweft.llm.licenses import scan_licenses
from warpweft.llm.mixing import MixSettings, mix_sources
from warpweft.llm.quality import QualityRules, compute_text_metrics
from warpweft.llm.simhash import near_duplicate_groups
from warpweft.llm.tables import read_table
from warpweft.llm.token_files import (
    TokenLayout,
    read_token_documents,
    write_token_files,
)
from warpweft.llm.toxicity import ToxicityModel
from warpweft.llm.warc import read_records, write_warc
from warpweft.operators.joins import lookup_join
from warpweft.storage import new_temp_path, write_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
EMBEDDING_SIZE = 64
N_CENTROIDS = 8


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum."""
    path = new_temp_path(spark, "token-files")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, path, read_tokenizer(BYTE_TOKENIZER), TokenLayout(END_OF_DOCUMENT)
    )
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the labels of an 80% training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(5)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "size(found.hits) AS n_hits",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models fitted on a 90% training split."""
    scores = score_texts(read_table(spark, sf_dir, "documents"), ~is_held_out(10))
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "score / n_tokens AS score_per_token",
    )


def bpe_round_trip(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``, using a lexicon compiled from ``docs``."""
    lexicon_path = f"{new_temp_path(docs.sparkSession, 'bpe')}/lexicon.arrow"
    codec = BpeCodec.compile(docs, read_tokenizer(WORD_TOKENIZER), lexicon_path)
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "octet_length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.ids",
    )


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and the digests of both results."""
    return bpe_round_trip(read_table(spark, sf_dir, "documents")).drop("ids")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with Bloom filters fitted on an 80% training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(5)
    filters = LanguageBloomFilters.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), filters.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC with duplicates as revisit records, then read each record's metadata via the index."""
    path = new_temp_path(spark, "warc")
    records = read_records(write_warc(read_table(spark, sf_dir, "pages"), path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains at least 80% of the item."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and its verdict under thresholds certified per language."""
    docs = read_table(spark, sf_dir, "documents")
    metrics = col("measures")
    doc_metrics = docs.select(
        "doc_id", "lang", compute_text_metrics("text").alias("measures")
    )
    doc_metrics = write_table(doc_metrics, new_temp_path(spark, "measures"))
    verdicts = QualityRules.fit(
        doc_metrics, metrics, read_table(spark, sf_dir, "labels")
    ).judge(doc_metrics, metrics)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flattened = verdicts.select("doc_id", "measures.*", "verdict.*")
    return flattened.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "risk_bound"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the minimum id in its connected component.

    Two documents are connected if the Hamming distance between their fingerprints is at most four.
    """
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where each document names the three common licenses, all matched labels, and the highest similarity."""
    matches = col("matches")
    base_matches = col("base")
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    base_template_ids = [TEMPLATES.index(name) for name in BASE_NAME_TEMPLATES]

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return scanned.withColumn(
        "base",
        F.filter(matches, lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each complete embedding to one of eight clusters, with its distance, inertia and centroid digest."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    centroids = Centroids.fit(
        embeddings, N_CENTROIDS, EMBEDDING_SIZE, rounds=10, scale=1024, seed=3
    )
    assignments = write_table(
        centroids.assign(embeddings), new_temp_path(spark, "clusters")
    )

    # As with individual distances, a sum that overflows 64 bits is null.
    distance_sum = when(every(col("distance").isNotNull()), try_sum("distance"))
    inertia = assignments.agg(distance_sum).first()[0]
    centroid_strings = (",".join(map(str, point)) for point in centroids.points)
    clusters = create_small_df(
        spark, enumerate(centroid_strings), "cluster int, centroid string"
    )
    clusters = clusters.select(
        "cluster", sha2("centroid", 256).alias("centroid_sha256")
    )
    clusters = (
        assignments.groupBy("cluster")
        .agg(distance_sum.alias("cluster_inertia"))
        .join(clusters, "cluster")
    )
    return lookup_join(assignments, clusters, "cluster", max_rows=N_CENTROIDS).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        lit(inertia).cast("long").alias("inertia"),
        "centroid_sha256",
        "n_compared",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with weights 3, 1, 2 and up to 2 epochs."""
    settings = MixSettings(share=1.5, max_epochs=2, block_words=1_024, shard_blocks=256)
    return mix_sources(
        read_table(spark, sf_dir, "documents"), [3, 1, 2], settings
    ).usage()


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
