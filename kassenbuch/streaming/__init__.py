"""Structured Streaming versions of the ledger and totals jobs.

Each job reads arriving files from a source folder, keeps its progress (and any state) in
a checkpoint folder and writes its output so that a restart after a stop at any point
ends with the same tables: per-batch outputs are written under ``batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own earlier attempt.
"""
