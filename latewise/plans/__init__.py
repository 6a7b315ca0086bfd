"""Runnable jobs: read a folder of tables, run an operator, store results."""
