"""Storage layer: plain Parquet directories published through small commit records.

Tables and outputs never delete or overwrite files. A writer writes to a new directory and then adds a
commit record that references it, so writes are atomic for readers and a job that fails
midway leaves the previous state intact.
"""
