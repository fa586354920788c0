"""End-to-end jobs.  Each ``*_query(spark, tables_dir)`` reads the raw tables in
``tables_dir`` and returns its result as a lazy DataFrame; ``run_*`` functions
also write the job's text outputs."""
