"""DuckDB SQL for the random initialisation in :mod:`warpweft.plans.fits`. The fits are iterative and are omitted."""

RANDOM_COL_LABELS = """
SELECT j, (('0x' || left(md5('42:' || j), 8))::BIGINT % 20)::INT AS label FROM corpus_terms
"""
