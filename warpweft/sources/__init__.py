"""Readers and writers for matrix text files, label files, persisted tables and the standard input tables."""
