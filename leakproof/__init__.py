"""Leakage-safe auditing and cross-validation of tabular binary-classification data on Spark.

The package is organised by what the code does:

- ``sources``: scans and sinks (missing-token aware table reader, file-position row index,
  guarded writers, the append-only run ledger).
- ``functions``: column expressions shared by every operator (missing tests, numeric text
  parsing, guarded statistics).
- ``operators``: lazy DataFrame operators (profiling, missingness, duplicates, drift, labels,
  folds, fold-fitted preprocessing, training, metrics, ledger analytics, submissions).
- ``plans``: the end-to-end jobs (audit, folds, experiments, submission, reports) and one
  ``(spark, root)`` entry point per job, where ``root`` is a folder holding the tables.
- ``streaming``: Structured Streaming versions of the ledger leaderboard and the
  prediction checks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
