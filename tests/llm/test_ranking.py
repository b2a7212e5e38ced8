import pytest
from pyspark.sql.functions import col

from warpweft.llm.ranking import get_top_n_rows


@pytest.mark.parametrize("n", [1, 37, 5_000])
def test_score_threshold_preserves_top_n_rows(spark, n):
    df = spark.range(2_000).selectExpr("id", "500 DIV (1 + id % 700) AS score")
    expected = sorted(
        (row for row in df.collect() if row.score > 0),
        key=lambda row: (-row.score, row.id),
    )
    assert get_top_n_rows(df, col("score"), "id", n).collect() == expected[:n]
