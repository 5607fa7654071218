"""End-to-end jobs and the named results they produce.

Each public function taking ``(spark, data_dir)`` reads the raw tables from ``data_dir`` and
returns one result as a DataFrame; the ``run_*`` functions are the jobs that write tables.
"""
