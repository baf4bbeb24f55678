"""Structured Streaming forms of the incremental jobs.

Each stream reads delivered files from a landing folder, keeps its progress in
a checkpoint folder (which must be shared storage on a cluster), and writes to
a table folder; run with ``trigger(availableNow=True)`` it ends equal to the
batch job over the same files.
"""
