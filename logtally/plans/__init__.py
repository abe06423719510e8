"""Whole jobs: the gated incremental run, its replay and the full refresh."""
