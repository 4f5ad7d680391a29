"""DataFrame -> DataFrame operators; they chain with ``DataFrame.transform``.

* ``silver``: flatten, parse times, normalise names, drop timeless rows,
  deduplicate by id, quarantine, preview.
* ``gold``: fact table, dimensions, the six summaries, ranked top-k.
* ``activity``: daily and hourly volumes, repository and actor summaries,
  commits, pull requests, organisations, sampling.
* ``quality``: duplicates, per-archive counts, arrival lag, null profile,
  time formats.
* ``approx``: HyperLogLog distinct counts, quantiles, heavy hitters.
* ``sequence``: sessions and value histories per key, safe for hot keys.
* ``graph``: connected components of the actor-repository graph.
* ``ingest_log``: download-log reports and archive coverage.
* ``forecast``: hourly volume profile, forecast and anomaly flags.
"""
