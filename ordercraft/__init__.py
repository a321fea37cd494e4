"""ordercraft: order consolidation and delivery analytics on Apache Spark.

Orders arrive from a database (customer and employee dimensions plus the
order history) and from sales-desk workbooks that land as file and row
records.  The library conforms the workbook rows to one schema, normalises
keys, looks up names, keeps one row per order ID by source priority, derives
each order's delivery status and answers the reporting questions of a
delivery dashboard, all as DataFrame plans that Spark distributes.

Packages:

* ``functions``  column expressions (key cleaning, lenient dates, labels)
* ``sources``    readers and writers (raw tables, workbooks, JDBC, CSV, stages)
* ``operators``  reusable DataFrame operators (lookups, dedup, reports, audits)
* ``plans``      end-to-end jobs (consolidate, clean, publish, refresh, upsert)
* ``streaming``  Structured Streaming versions of the consolidation and reports
* ``jobs``       ready-to-run jobs over a folder of raw tables
"""

__version__ = "0.1.0"
