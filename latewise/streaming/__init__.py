"""Structured Streaming jobs for data that keeps arriving.

Every job reads a folder (or file) of Parquet as a stream, keeps its
progress in a checkpoint folder, and is run with ``availableNow`` so one
call processes everything that has landed and stops; calling it again later
resumes after the last committed batch. A restart never loses or repeats
input: sinks are either the exactly-once file sink or ``foreachBatch``
writers that are idempotent for a replayed batch.
"""
