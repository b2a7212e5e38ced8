"""Configuration for matrix file jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from enum import StrEnum

from warpweft.clustering.settings import FitSettings, Method
from warpweft.functions.labels import DEFAULT_SEED

REQUIRED_FIT_SETTINGS = ["k", "max_iterations", "epsilon"]


class Algorithm(StrEnum):
    FIT = "modularity"
    EXPORT = "compute-independence"

    @classmethod
    def _missing_(cls, value: object) -> Algorithm:
        raise ValueError(f"unknown algorithm {value!r}; choose from {', '.join(cls)}")


def _setting_field(help_text: str, value_type: type, default: object = MISSING):
    return field(default=default, metadata={"help": help_text, "type": value_type})


def _require_settings(names: list[str], values: Mapping[str, object]) -> None:
    if missing := [name for name in names if values.get(name) is None]:
        raise ValueError(f"missing required settings: {', '.join(missing)}")


@dataclass(frozen=True)
class JobSettings:
    """Job configuration. Fields without a default are required, and a fit also requires ``REQUIRED_FIT_SETTINGS``.

    All settings are validated on construction, before the job reads or writes anything.
    """

    input_path: str = _setting_field("file or folder of i,j,value lines", str)
    n_rows: int = _setting_field("declared number of rows", int)
    n_cols: int = _setting_field("declared number of columns", int)
    results_path: str = _setting_field(
        "new folder for the label file or the exported matrix", str
    )
    k: int | None = _setting_field("number of paired clusters", int, None)
    max_iterations: int | None = _setting_field(
        "number of the last sweep, counting from 0", int, None
    )
    epsilon: float | None = _setting_field(
        "stop when the criterion changes by at most this", float, None
    )
    algorithm: Algorithm = _setting_field(
        "modularity (fit) or compute-independence (export)", str, Algorithm.FIT
    )
    method: Method = _setting_field("row, block or graph", str, Method.GRAPH)
    center: bool | None = _setting_field(
        "subtract expected weights (default: for an export, not for a fit)", bool, None
    )
    use_kmeans: bool = _setting_field(
        "start from k-means on the columns, not from random labels", bool, False
    )
    kmeans_max_iterations: int = _setting_field("iteration limit of k-means", int, 30)
    kmeans_runs: int = _setting_field(
        "number of k-means runs, of which the best is kept", int, 1
    )
    seed: int = _setting_field("seed of the random or k-means start", int, DEFAULT_SEED)
    report_path: str = _setting_field(
        "new folder for the report and bad lines (default: RESULTS_PATH-report)",
        str,
        "",
    )

    def __post_init__(self) -> None:
        object.__setattr__(self, "algorithm", Algorithm(self.algorithm))
        object.__setattr__(self, "method", Method(self.method))
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = setting.metadata["type"]
            if value is not setting.default and not isinstance(
                value, (int, float) if expected_type is float else expected_type
            ):
                raise ValueError(
                    f"{setting.name} must be of type {expected_type.__name__}, got {value!r}"
                )
        if self.center is None:
            object.__setattr__(self, "center", self.algorithm is Algorithm.EXPORT)
        if min(self.n_rows, self.n_cols) < 0:
            raise ValueError(
                f"the shape must not be negative, got {self.n_rows} x {self.n_cols}"
            )
        if min(self.kmeans_max_iterations, self.kmeans_runs) < 1:
            raise ValueError("kmeans_max_iterations and kmeans_runs must be at least 1")
        if self.algorithm is Algorithm.FIT:
            self.fit_settings()
        object.__setattr__(
            self,
            "report_path",
            self.report_path or f"{self.results_path.rstrip('/')}-report",
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, object]) -> JobSettings:
        """Build settings from a parsed config file or command line. Keys may use hyphens instead of underscores."""
        values = {
            key.replace("-", "_"): value
            for key, value in config.items()
            if value is not None
        }
        if unknown := sorted(values.keys() - {setting.name for setting in fields(cls)}):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        _require_settings(
            [setting.name for setting in fields(cls) if setting.default is MISSING],
            values,
        )
        return cls(**values)

    def fit_settings(self) -> FitSettings:
        """Return the settings used for fitting. Raise if any are missing or invalid."""
        _require_settings(REQUIRED_FIT_SETTINGS, vars(self))
        return FitSettings(
            self.k, self.max_iterations, self.epsilon, self.center, self.method
        )
