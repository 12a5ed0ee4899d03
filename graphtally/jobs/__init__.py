"""Batch jobs that validate their input, run operators and write the results.

Each job owns an ``output`` folder and writes its tables to subfolders, with rejected input in ``quarantine``.
Read them with ``graphtally.sources.stored.read_table``.
"""
