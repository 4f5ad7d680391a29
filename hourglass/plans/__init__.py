"""Batch jobs that read and store the lake's layers.

* ``lake``: layout under one root, checkpoint folder, lineage cuts.
* ``bronze``: archive manifest, parallel verified fetch, bronze landing.
* ``silver_build``: silver from nested events or raw lines, with quarantines.
* ``merge``: upsert a batch of raw lines into stored silver.
* ``gold_build``: the nine gold tables from stored silver.
* ``storage``: Parquet and JSON readers and writers with options.
* ``ingest``: archives to gold in one run.
"""
