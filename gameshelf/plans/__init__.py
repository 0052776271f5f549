"""Batch jobs.

Every job takes a SparkSession and ``data_dir``, the directory of the input tables, and
returns a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new
directory in the session's scratch space.
"""
