"""Batch jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that modify tables also take ``output_dir``. They read it as an overlay on the input
directory, publish all outputs there in a single release, and return the results of the current run.
Without an output directory, the job is a dry run that does the same work in a scratch directory.

The ``sql`` directory has plain SQL equivalents of most jobs, which the tests use as a reference.
"""
