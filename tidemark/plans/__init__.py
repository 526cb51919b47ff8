"""Named jobs.  Each is a function of ``(spark, table_dir)`` that reads the
warehouse tables under ``table_dir`` and returns a lazy DataFrame."""
