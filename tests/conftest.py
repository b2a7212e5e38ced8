from tests.support.fixtures import (
    either_budget,
    folder,
    no_broadcast,
    odd_tables,
    sample_tables,
    spark,
    tables,
)

__all__ = [
    "either_budget",
    "folder",
    "no_broadcast",
    "odd_tables",
    "sample_tables",
    "spark",
    "tables",
]
