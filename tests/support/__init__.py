"""Fixtures, synthetic data and brute-force reference implementations for the tests."""
