"""salesmart: turn messy point-of-sale invoice exports into a queryable sales warehouse on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``salesmart.functions``  column rules (null tokens, dates, money, names, statuses, labels)
* ``salesmart.operators``  cleaning, de-duplication, star-schema building, metrics and checks
* ``salesmart.sources``    reading exports (Parquet, CSV) and writing CSV, JSON and JDBC
* ``salesmart.plans``      the warehouse (catalog tables, calendar, views) and the load jobs
* ``salesmart.streaming``  continuous ingestion of arriving export files
* ``salesmart.jobs``       ready-made jobs of (spark, data_dir) over a folder of Parquet tables
"""

__version__ = "0.1.0"
