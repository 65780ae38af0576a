"""Structured Streaming jobs that ingest files as they are added to a table's input directory.

Each job reads the available files, publishes one release per micro-batch, and returns the current
state of its output table. Rerunning with the same output directory resumes where it stopped.
"""
