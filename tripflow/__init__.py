"""tripflow: batch and streaming analytics over raw taxi-trip text and keyed text dumps, on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and plan the
shuffles.  The ``plans`` package wires operators into end-to-end jobs that read
the raw tables of a folder; ``streaming`` runs the same logic incrementally.
"""

__version__ = "0.1.0"
