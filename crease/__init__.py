"""Ball-by-ball cricket analytics on Apache Spark.

``crease.functions`` holds schemas and column formulas, ``crease.sources`` the
readers, writers and the event transport, ``crease.operators`` the
DataFrame-to-DataFrame building blocks, ``crease.plans`` the named jobs over a
table folder, and ``crease.streaming`` the live feed ingest and running totals.
"""

__version__ = "0.1.0"
