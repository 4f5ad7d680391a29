"""Structured Streaming jobs over archives as they land.

* ``ingest``: exactly-once streaming silver and streaming dedup, restartable.
* ``hourly``: hourly counts with a 6-hour watermark, late rows, hourly top repos.
* ``fetch_monitor``: running per-run counts of the download log.
* ``state``: per-batch state folders that make ``foreachBatch`` idempotent.
"""
