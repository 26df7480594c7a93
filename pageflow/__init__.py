"""pageflow: hourly page-view ingest and reporting on Apache Spark.

Hourly page-view dumps (``pageviews-YYYYMMDD-HH0000.gz``, one line per
``domain page views bytes``) are validated file by file, stripped of
blocklisted pages, loaded once into an hour-partitioned Parquet fact table
and summarised into per-hour CSV reports of the most viewed pages of each
domain.  Everything is expressed with DataFrames so that Spark plans one job
over all hours and files instead of looping over them.

Layout:

* ``functions``  column expressions (file names, dump lines, run bounds)
* ``sources``    readers for tables, landing folders and downloads
* ``operators``  DataFrame transforms: parsing, ranking, diagnostics
* ``plans``      side-effecting jobs: the store, ingest, reports, repairs
* ``streaming``  Structured Streaming versions of the ingest and totals
"""

__version__ = "0.1.0"
