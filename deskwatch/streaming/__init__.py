"""Structured Streaming jobs that update reports incrementally as files arrive.

Each job starts its query and returns a ``LiveTable``. Checkpoints are stored under ``output_dir``,
so restarting a job with the same directory resumes it without losing or double-counting rows.
"""
