"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Each job stores its tables and checkpoint in a ``target`` directory and resumes from there. By default it
processes all available data, stops and returns its main table; use ``MicroBatchConfig`` to keep it running.
Unless a job documents otherwise, late data is never dropped, so none of the jobs sets a watermark.
"""
