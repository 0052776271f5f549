"""Streaming jobs that process files as they arrive in the input tables.

Late data is always accepted, so none of these jobs uses a watermark. State is kept in Spark's
state store or in Parquet tables under ``out_dir``, alongside a checkpoint for each job.
Batches are idempotent, so a job can be stopped at any time and restarted with the same
``out_dir``. All six jobs can share one ``out_dir``.

By default, a job processes the available files, stops, and returns its table. If ``every`` is set
to a trigger interval, such as ``"1 minute"``, it keeps running.
"""
