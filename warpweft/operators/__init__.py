"""Operators on sparse matrices, graphs and cluster labels. Labels are stored as ``(id, label)`` DataFrames."""
