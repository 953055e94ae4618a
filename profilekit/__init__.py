"""profilekit: unified customer profiles as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

* ``functions`` - Column-level helpers (contact normalization, strict JSON, Levenshtein blocking keys).
* ``sources``   - scans, sinks, landing of files and API payloads, table loading.
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, numbering, linking, contracts, changes).
* ``plans``     - the jobs a data team runs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs with checkpoints and versioned, replay-safe tables.
"""

__version__ = "0.1.0"
