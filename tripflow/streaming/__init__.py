"""Structured Streaming versions of the trip and join jobs.

Every query reads its source with ``readStream``, keeps progress in a
checkpoint folder and writes through an exactly-once sink: the Parquet file
sink for appended rows, or a ledger-committed ``foreachBatch`` for changing
aggregates, so a stop and restart neither loses nor repeats rows.
"""
