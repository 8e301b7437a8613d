"""Synthetic data at any scale. Output is deterministic for given parameters and tables, regardless of partitioning."""
