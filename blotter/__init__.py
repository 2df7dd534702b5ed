"""Spark-native analytics for public-safety incident data.

The package loads crime reports, arrest records, socioeconomic indicators and
area shapes; cleans, versions, unions and joins them; and produces district and
category reports, time-series trends, data-quality profiles and spatial
summaries. Every job is a DataFrame plan that Spark optimises and distributes.

Layout:

* ``functions``  -- column expressions (parsing, calendar parts, labels, geometry)
* ``operators``  -- reusable DataFrame-to-DataFrame building blocks
* ``sources``    -- table, page, CSV, GeoJSON and remote-service readers and writers
* ``plans``      -- the named jobs, each a function of ``(spark, base_dir)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
