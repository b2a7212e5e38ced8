"""Co-clustering model: fitting, prediction and persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from warpweft.clustering.settings import FitSettings
from warpweft.clustering.starts import random_labels
from warpweft.clustering.sweeps import FitProgress, SweepRunner, to_single_run_labels
from warpweft.frames import union_with_side_column
from warpweft.matrix import SparseMatrix, filter_finite_entries
from warpweft.operators.joins import lookup_join
from warpweft.operators.scoring import ClusterScorer
from warpweft.operators.vectors import sum_by_position
from warpweft.storage import checkpoint, read_json, require_paths_absent, write_json

ROW_SCHEMA = "id long, label int, score double"
COL_SCHEMA = "id long, label int, score double, total double"


@dataclass(frozen=True)
class CoClustering:
    """A fitted co-clustering. ``rows`` and ``cols`` hold ``(id, label, score)``; ``cols`` also has ``total``."""

    rows: DataFrame
    cols: DataFrame
    settings: FitSettings
    progress: FitProgress

    @classmethod
    def from_sweeps(cls, runner: SweepRunner, run: int = 0) -> CoClustering:
        """Build a model from one run's current labels, checkpointed so they stay valid after ``runner`` closes."""
        rows = checkpoint(runner.row_labels(run).drop("run"))
        cols = checkpoint(runner.col_labels(run).drop("run"))
        return cls(rows, cols, runner.settings, runner.progress[run, 0])

    @property
    def labels(self) -> DataFrame:
        """Row and column labels as ``(side, id, label)``, where ``side`` is ``'row'`` or ``'col'``."""
        return union_with_side_column(row=self.rows, col=self.cols).select(
            "side", "id", "label"
        )

    @property
    def history(self) -> DataFrame:
        return self.progress.history(self.cols.sparkSession)

    def top_columns(self, n: int) -> DataFrame:
        """Return ``(label, rank, id, score)`` for each cluster's ``n`` highest-scoring columns.

        Spark applies the rank limit within each task before the shuffle, so large clusters do not cause skew.
        """
        rank = row_number().over(
            Window.partitionBy("label").orderBy(desc("score"), "id")
        )
        return self.cols.select("label", rank.alias("rank"), "id", "score").filter(
            col("rank") <= n
        )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Return ``(id, label, score)`` for new rows given as ``(i, j, v)``. Unknown columns are ignored.

        Each row is centred using its own sum and the column sums of the fitted matrix.
        """
        k = self.settings.k
        scorer = (
            ClusterScorer.from_columns(self.cols, k)
            if self.settings.center
            else ClusterScorer.uncentred(k)
        )
        labelled_entries = lookup_join(
            filter_finite_entries(entries),
            self.cols.selectExpr("id AS j", "label"),
            "j",
        )
        weights = sum_by_position(labelled_entries, ["i"], "label", k)
        return scorer.assign(weights, self.settings.tie).selectExpr(
            "i AS id", "label", "score"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The summary is written last, so a partial save cannot be loaded."""
        spark = self.cols.sparkSession
        require_paths_absent(spark, path)
        self.rows.write.parquet(f"{path}/rows")
        self.cols.write.parquet(f"{path}/cols")
        write_summary(spark, path, self.settings, self.progress)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CoClustering:
        settings, progress = read_summary(spark, path)
        rows = spark.read.schema(ROW_SCHEMA).parquet(f"{path}/rows")
        return cls(
            rows,
            spark.read.schema(COL_SCHEMA).parquet(f"{path}/cols"),
            settings,
            progress,
        )


def write_summary(
    spark: SparkSession, folder: str, settings: FitSettings, progress: FitProgress
) -> None:
    write_json(
        spark,
        f"{folder}/summary.json",
        {"settings": asdict(settings), "progress": progress.to_json()},
    )


def read_summary(spark: SparkSession, folder: str) -> tuple[FitSettings, FitProgress]:
    summary = read_json(spark, f"{folder}/summary.json")
    return FitSettings(**summary["settings"]), FitProgress.from_json(
        summary["progress"]
    )


def fit(
    matrix: SparseMatrix, settings: FitSettings, start: DataFrame | None = None
) -> CoClustering:
    """Co-cluster ``matrix`` from the initial column labels ``start``, which default to seeded random labels."""
    if start is None:
        start = random_labels(matrix.cols.ids, settings.k)
    with SweepRunner(matrix, to_single_run_labels(start), settings) as runner:
        runner.finish()
        return CoClustering.from_sweeps(runner)
