"""Catalog jobs over a folder of catalog tables.

Each public function takes a Spark session and the folder holding the catalog's
tables (``dump_rows``, ``feed_pages``, ``landed_records``, ``staged_delta``,
``snapshot_rows``, ``snapshot_dirs`` as Parquet) and returns a DataFrame.
Next to many of them sits a DuckDB statement over the same tables stating what
the job must return; the tests compare the two.
"""
