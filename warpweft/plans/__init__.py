"""Predefined queries over the standard input tables.

Each query takes a SparkSession and the directory of the tables, and returns a DataFrame. Reports and other side
outputs are written to the new directory ``output`` if the query accepts one, and by default to a new subdirectory of
the shared directory. Each ``*_sql`` module holds the DuckDB SQL equivalents of the queries in its sibling module.
"""
