"""Structured Streaming jobs: submissions, phone bursts and model labels.

Every job writes through ``foreachBatch`` into write-once folders named by
batch id, so a batch replayed after a failure skips its committed folder or
writes a fresh attempt beside a failed one, and never adds rows twice;
progress lives in the checkpoint location.
"""
