"""Structured Streaming jobs that read source tables as file streams.

Rows can arrive weeks late and out of order, so no job sets a watermark. Each job's merge is
idempotent and order-independent, which also makes it safe to replay a micro-batch after a restart.
A job stores its tables and checkpoint under `target`, and resumes when rerun with the same target.
The output table is created by the first micro-batch, so a job fails to return it if the source has no files yet.
"""
