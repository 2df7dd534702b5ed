"""Named jobs. Each is a function of ``(spark, base_dir, **parameters)`` that reads the
lake tables under ``base_dir`` and returns a DataFrame (or writes and reads back)."""
