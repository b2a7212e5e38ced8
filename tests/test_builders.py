from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.support.compare import get_physical_plan, rows_of
from warpweft.frames import create_small_df
from warpweft.partitioning import repartition_if_skewed
from warpweft.session import session_settings
from warpweft.sources import builders
from warpweft.sources.builders import build_purchase_matrix, word_counts


def test_word_counts_handles_edge_case_texts(spark):
    texts = [None, "", "one", "b A a é B a", "same " * 5_000]
    expected = [
        (i, *pair)
        for i, text in enumerate(texts)
        for pair in Counter((text or "").lower().split()).items()
    ]
    actual_df = word_counts(
        create_small_df(spark, enumerate(texts), "id long, text string")
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_word_counts_avoids_shuffle_for_evenly_partitioned_input(spark, capsys):
    texts_df = spark.range(
        1_000, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr("id", "hex(id) AS text")
    word_counts(repartition_if_skewed(texts_df, "id")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_word_counts_parallelizes_single_row_group_file(spark, tmp_path):
    spark.range(5_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS text"
    ).write.parquet(f"{tmp_path}/texts")
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        texts_df = spark.read.parquet(f"{tmp_path}/texts")
        parallelism = spark.sparkContext.defaultParallelism
        assert texts_df.rdd.getNumPartitions() >= parallelism
        assert (
            word_counts(repartition_if_skewed(texts_df, "id"))
            .select(spark_partition_id())
            .distinct()
            .count()
            == parallelism
        )


def test_purchase_matrix_joins_orders_to_line_items_without_broadcast(
    spark, monkeypatch
):
    plans = []
    original_checkpoint = builders.checkpoint
    monkeypatch.setattr(
        builders,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    orders_df = create_small_df(
        spark,
        [(1, 10), (2, None), (3, 30), (3, 31), (None, 40)],
        "order long, customer long",
    )
    line_items = [
        (1, 5, 2.0),
        (1, 5, 2.0),
        (1, None, 1.0),
        (2, 5, 1.0),
        (3, 6, 4.0),
        (4, 6, 1.0),
        (None, 7, 1.0),
    ]
    matrix = build_purchase_matrix(
        orders_df,
        create_small_df(spark, line_items, "order long, product long, quantity double"),
    )
    assert rows_of(matrix.entries) == [
        (10, 5, 2.0),
        (10, 5, 2.0),
        (30, 6, 4.0),
        (31, 6, 4.0),
    ]
    assert len(plans) == 1 and "Broadcast" not in plans[0]
