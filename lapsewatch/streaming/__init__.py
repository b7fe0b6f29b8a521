"""Streaming jobs that incrementally update stored tables as new files land in an input folder.

Like a batch job, each takes `(spark, source)` and returns its table. By default it processes the
available files and stops; with an `every` trigger interval such as "5 minutes", it keeps running.
Restarting with the same `output_dir` resumes where it left off. No watermark is used,
because late data must never be dropped.
"""
