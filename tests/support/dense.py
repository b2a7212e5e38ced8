"""Brute-force reference implementations on dense arrays that follow the mathematical definitions directly."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import fetch_rows
from warpweft.frames import create_small_df
from warpweft.matrix import SparseMatrix
from warpweft.plans.shared_sql import CHECKED_LINES_CTE


@dataclass
class DenseFit:
    rows: dict[int, int]
    cols: dict[int, int]
    col_scores: dict[int, float]
    criteria: list[float]
    final_criterion: float

    @property
    def labels(self) -> dict[tuple[str, int], int]:
        return {("row", i): g for i, g in self.rows.items()} | {
            ("col", j): g for j, g in self.cols.items()
        }


@dataclass
class Dense:
    """A dense in-memory matrix with its row and column ids."""

    a: np.ndarray
    rows: list[int]
    cols: list[int]

    @classmethod
    def of(cls, values) -> "Dense":
        a = np.array(values, dtype=float)
        return cls(a, list(range(a.shape[0])), list(range(a.shape[1])))

    @classmethod
    def from_entries(cls, entries, rows, cols) -> "Dense":
        rows, cols = sorted(rows), sorted(cols)
        row_index, col_index = (
            {key: index for index, key in enumerate(ids)} for ids in (rows, cols)
        )
        a = np.zeros((len(rows), len(cols)))
        for i, j, v in entries:
            if i in row_index and j in col_index and v is not None and np.isfinite(v):
                a[row_index[i], col_index[j]] += v
        return cls(a, rows, cols)

    def to_spark(self, spark: SparkSession) -> SparseMatrix:
        entries = [(i, j, self.a[i, j]) for i, j in np.argwhere(self.a).tolist()]
        return SparseMatrix.shaped(
            create_small_df(spark, entries, "i long, j long, v double"), *self.a.shape
        )

    def scaled(self, center: bool = True) -> tuple[np.ndarray, float]:
        """Return the scaled modularity matrix and its positive scale factor. Scaling avoids division, keeping it exact."""
        if not center:
            return self.a, 1.0
        total = self.a.sum()
        return np.sign(total) * (
            total * self.a - np.outer(self.a.sum(1), self.a.sum(0))
        ), abs(total)

    def criterion(self, labels: dict[tuple[str, int], int]) -> float:
        b, scale = self.scaled()
        same_cluster = np.equal.outer(
            [labels["row", i] for i in self.rows], [labels["col", j] for j in self.cols]
        )
        return b[same_cluster].sum() / scale

    def fit(
        self, start: dict, k: int, center=True, last=True, sweeps=31, epsilon=1e-9
    ) -> DenseFit:
        b, scale = self.scaled(center)
        col_labels = [start.get(j) for j in self.cols]
        criteria = []
        while len(criteria) < sweeps:
            row_scores = b @ one_hot(col_labels, k)
            row_labels = choose(row_scores, last)
            col_scores = b.T @ one_hot(row_labels, k)
            col_labels = choose(col_scores, last)
            criteria.append(row_scores.max(1).sum())
            if (
                len(criteria) > 1
                and abs(criteria[-1] - criteria[-2]) / scale <= epsilon
            ):
                break
        best_scores = col_scores.max(1)
        return DenseFit(
            dict(zip(self.rows, row_labels)),
            dict(zip(self.cols, col_labels)),
            dict(zip(self.cols, best_scores / scale)),
            [value / scale for value in criteria],
            best_scores.sum() / scale,
        )

    def exact(self) -> "Dense":
        """Return a copy that holds arbitrary-precision Python integers, so products are exact."""
        return Dense(self.a.astype(np.int64).astype(object), self.rows, self.cols)

    def distances_to_means(
        self, labels: dict[int, int], center: bool = True
    ) -> dict[int, np.ndarray]:
        """Return every column's squared distance to the centroid of each non-empty cluster."""
        points = np.divide(*self.scaled(center)).T
        col_labels = np.array([labels[j] for j in self.cols])
        return {
            g: np.square(points - points[col_labels == g].mean(0)).sum(1)
            for g in set(labels.values())
        }

    def share_nearest_own_mean(
        self, labels: dict[int, int], center: bool = True
    ) -> float:
        distances = self.distances_to_means(labels, center)
        assigned_distances = np.array(
            [distances[labels[j]][index] for index, j in enumerate(self.cols)]
        )
        return np.mean(
            assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9
        )


def one_hot(labels: list, k: int) -> np.ndarray:
    return np.array(
        [[label == g for g in range(k)] for label in labels], dtype=int
    ).reshape(-1, k)


def choose(scores: np.ndarray, last: bool = True) -> list[int]:
    return [int(np.flatnonzero(row == row.max())[-1 if last else 0]) for row in scores]


def load_doc_term_matrix(folder: str, source: str = "term_counts") -> Dense:
    rows = fetch_rows(folder, "SELECT i FROM corpus_docs")
    cols = fetch_rows(folder, "SELECT j FROM corpus_terms")
    entries = fetch_rows(folder, f"SELECT i, j, v FROM {source}")
    return Dense.from_entries(entries, [i for (i,) in rows], [j for (j,) in cols])


def load_text_matrix(folder: str, name: str) -> Dense:
    where_clause = f"WHERE matrix = '{name}'"
    [(n_rows, n_cols)] = fetch_rows(
        folder,
        f"WITH {CHECKED_LINES_CTE} SELECT n_rows, n_cols FROM shapes {where_clause}",
    )
    entries = fetch_rows(
        folder,
        f"WITH {CHECKED_LINES_CTE} SELECT i, j, v FROM checked_lines {where_clause} AND reason IS NULL",
    )
    return Dense.from_entries(entries, range(n_rows), range(n_cols))


def load_initial_term_labels(folder: str) -> dict[int, int]:
    return dict(
        fetch_rows(
            folder, "SELECT j, label FROM corpus_terms WHERE label BETWEEN 0 AND 19"
        )
    )


def reference_label_propagation(
    edges: list[tuple], labels: dict[int, int], k: int, sweeps: int
) -> list[dict[int, int]]:
    """Return the initial vertex labels and the labels after each iteration of label propagation."""
    history = [labels]
    for _ in range(sweeps):
        for directed_edges in (
            edges,
            [(dst, src, weight) for src, dst, weight in edges],
        ):
            label_weights = defaultdict(lambda: [0.0] * k)
            for sender, receiver, weight in directed_edges:
                label_weights[receiver][labels[sender]] += weight
            labels = labels | {
                vertex: sums.index(max(sums)) for vertex, sums in label_weights.items()
            }
        history.append(labels)
    return history


def make_labels_df(spark: SparkSession, labels) -> DataFrame:
    pairs = labels.items() if isinstance(labels, dict) else enumerate(labels)
    return create_small_df(spark, pairs, "id long, label int")


def index_labels_by_side(
    rows: list, column: str = "label"
) -> dict[tuple[str, int], int]:
    labels = {(row.side, row.id): row[column] for row in rows}
    assert len(labels) == len(rows)
    return labels
