"""Configuration for a co-clustering fit."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from warpweft.functions.labels import TieBreak, validate_num_clusters

# Each method also accepts the name of the corresponding Spark matrix or graph API as an alias.
_METHOD_ALIASES = {"rowMatrix": "row", "blockMatrix": "block", "graphx": "graph"}


class Method(StrEnum):
    """Execution strategy for sweeps.

    ``ROW`` broadcasts the column labels if they fit the broadcast budget, and otherwise falls back to
    ``BLOCK``, which keeps all labels distributed. Both give the same result. ``GRAPH`` runs like
    ``ROW`` with label propagation semantics: ties go to the lowest cluster label, and the criterion does
    not trigger early stopping.
    """

    ROW = "row"
    BLOCK = "block"
    GRAPH = "graph"

    @classmethod
    def _missing_(cls, value: object) -> Method:
        if value in _METHOD_ALIASES:
            return cls(_METHOD_ALIASES[value])
        raise ValueError(f"unknown method {value!r}; choose from {', '.join(cls)}")


@dataclass(frozen=True)
class FitSettings:
    """Fit parameters. Sweeps are numbered from 0 to ``max_iterations`` inclusive, so the default allows 31.

    A fit stops early once a sweep changes the criterion by at most ``epsilon``. With ``center`` disabled it
    uses the raw weights instead of subtracting their expected values under independence.
    """

    k: int
    max_iterations: int = 30
    epsilon: float = 1e-9
    center: bool = True
    method: Method = Method.ROW

    def __post_init__(self) -> None:
        validate_num_clusters(self.k)
        if self.max_iterations < 0:
            raise ValueError(
                f"max_iterations must not be negative, got {self.max_iterations}"
            )
        object.__setattr__(self, "method", Method(self.method))

    @property
    def tie(self) -> TieBreak:
        return TieBreak.FIRST if self.method is Method.GRAPH else TieBreak.LAST
