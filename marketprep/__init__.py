"""Spark jobs that turn landed market quotes and news into model-ready tables.

The package is a library of DataFrame operators (``operators``), column
functions (``functions``), readers and writers (``sources``), end-to-end jobs
over a folder of landed tables (``plans``) and continuous jobs
(``streaming``). Every operator takes and returns a DataFrame, so they compose
with ``DataFrame.transform``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
