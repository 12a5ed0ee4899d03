"""Shared operator utilities for correctness and skew handling on a cluster: scratch tables, salting, split windows."""
