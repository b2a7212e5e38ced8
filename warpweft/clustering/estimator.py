"""A ``pyspark.ml`` co-clustering estimator and model for pipelines and parameter grids. Both support persistence."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasTol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from warpweft.clustering.kmeans import KMeansRuns, kmeans_runs
from warpweft.clustering.model import CoClustering, fit
from warpweft.clustering.settings import FitSettings
from warpweft.clustering.starts import random_labels
from warpweft.functions.labels import DEFAULT_SEED
from warpweft.matrix import SparseMatrix


class _CoClusteringParams(HasMaxIter, HasTol, HasSeed):
    k = Param(Params._dummy(), "k", "number of paired clusters", TypeConverters.toInt)
    center = Param(
        Params._dummy(),
        "center",
        "subtract each cell's expected weight",
        TypeConverters.toBoolean,
    )
    method = Param(
        Params._dummy(), "method", "row, block or graph", TypeConverters.toString
    )
    initMode = Param(
        Params._dummy(), "initMode", "random or kmeans", TypeConverters.toString
    )
    kmeansRuns = Param(
        Params._dummy(),
        "kmeansRuns",
        "k-means runs, of which the best is kept",
        TypeConverters.toInt,
    )
    kmeansMaxIter = Param(
        Params._dummy(),
        "kmeansMaxIter",
        "iteration limit of k-means",
        TypeConverters.toInt,
    )
    shape = Param(
        Params._dummy(),
        "shape",
        "[rows, columns] from 0; if unset, the ids that occur",
        TypeConverters.toListInt,
    )

    def __init__(self):
        super().__init__()
        defaults = FitSettings(k=2)
        self._setDefault(
            k=defaults.k,
            maxIter=defaults.max_iterations,
            tol=defaults.epsilon,
            center=defaults.center,
        )
        self._setDefault(
            method=defaults.method.value, initMode="random", seed=DEFAULT_SEED
        )
        self._setDefault(kmeansRuns=1, kmeansMaxIter=30)


class CoClusteringModel(Model, _CoClusteringParams, MLReadable, MLWritable):
    """Transforms ``(i, j, v)`` entries into ``(id, label, score)`` per row. ``result`` holds the full fit result.

    Like other training summaries, the ``kmeans`` runs of a newly fitted model are not saved with it.
    """

    def __init__(
        self, result: CoClustering | None = None, kmeans: KMeansRuns | None = None
    ):
        super().__init__()
        self.result, self.kmeans = result, kmeans

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.result.predict(dataset)

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.result.save(f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> CoClusteringModel:
        model = super().load(path)
        model.result = CoClustering.load(self.sparkSession, f"{path}/data")
        return model


class ModularityCoClustering(
    Estimator, _CoClusteringParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits on a DataFrame of ``(i, j, v)`` entries. ``explainParams()`` lists the parameters."""

    def __init__(self, **params: object):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: object) -> ModularityCoClustering:
        return self._set(**params)

    def setK(self, value: int) -> ModularityCoClustering:
        return self._set(k=value)

    def setMaxIter(self, value: int) -> ModularityCoClustering:
        return self._set(maxIter=value)

    def _fit(self, dataset: DataFrame) -> CoClusteringModel:
        get_param = self.getOrDefault
        settings = FitSettings(
            get_param("k"),
            self.getMaxIter(),
            self.getTol(),
            get_param("center"),
            get_param("method"),
        )
        if get_param("initMode") not in ("random", "kmeans"):
            raise ValueError(
                f"unknown initMode {get_param('initMode')!r}; choose from random, kmeans"
            )
        if self.isSet("shape"):
            matrix = SparseMatrix.shaped(dataset, *get_param("shape"))
        else:
            matrix = SparseMatrix.from_entries(dataset)
        runs = None
        initial_labels = random_labels(matrix.cols.ids, settings.k, self.getSeed())
        if get_param("initMode") == "kmeans":
            kmeans_options = {
                "runs": get_param("kmeansRuns"),
                "max_iterations": get_param("kmeansMaxIter"),
            }
            runs = kmeans_runs(
                matrix,
                settings.k,
                center=settings.center,
                seed=self.getSeed(),
                **kmeans_options,
            )
            initial_labels = runs.labels[runs.best]
        return self._copyValues(
            CoClusteringModel(fit(matrix, settings, initial_labels), runs)
        )
