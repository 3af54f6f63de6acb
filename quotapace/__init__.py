"""Sales pacing on Spark.

Tracks sign-ups, activations and cancellations against their targets: cleans
the raw spreadsheet exports, aggregates them by city, channel or seller,
projects end-of-cycle results from a business-day calendar and reports
attainment, average ticket, productivity, alert bands, totals and a
day-by-day channel matrix.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
transformation built from Spark's own functions, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions``  column expressions (key cleaning, date parsing, cycles, metrics)
* ``sources``    declared schemas, table readers and the workbook decoder
* ``operators``  reusable table operators (ingest, calendars, facets, audits)
* ``plans``      the reports and analyses built from the operators
* ``streaming``  Structured Streaming versions of the ingest and live reports
* ``jobs``       one ``(spark, data_dir)`` function per named job
"""

__version__ = "0.1.0"
