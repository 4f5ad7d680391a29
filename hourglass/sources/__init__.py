"""Readers for landed tables, raw archive lines, gzip archives and listings.

* ``tables``: the lake's Parquet tables by name.
* ``lines``: raw JSON lines: validity, one-pass parsing with the fixed schema,
  quarantine, the first-lines peek and the JSON shape audits.
* ``archives``: gzip and bronze text archives as numbered lines.
* ``listing``: storage listings, data-file filters and per-layer summaries.
"""
