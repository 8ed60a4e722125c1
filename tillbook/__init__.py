"""tillbook: shop, bank, clinic and store-sales analytics as Spark jobs.

The package is organised the way the work flows:

* ``sources``   typed readers for the company tables and the request log.
* ``functions`` column expressions with exact business semantics.
* ``operators`` reusable distributed building blocks (ordered prefix sums,
  dense numbering, ordered admission, integrity rules).
* ``plans``     the jobs themselves: reports, integrity checks, batch
  transactions, table layouts and data generators.
* ``streaming`` the incremental request-log ingest.

Every job is a function from DataFrames to DataFrames; thin wrappers taking
``(spark, data_dir)`` load the tables and call them.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
