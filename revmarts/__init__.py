"""revmarts: customer, sales and revenue marts built as Spark DataFrame jobs.

Raw CRM deals, billing payments and shop orders are typed and cleaned in
staging, linked into one customer dimension by normalized email, published as
facts and dimensions, and checked with declarative data-quality rules.

Layout:

* ``functions`` -- column expressions (email key, money casts, outcomes).
* ``sources`` -- reading feeds with schema checks, publishing views and tables.
* ``operators`` -- DataFrame -> DataFrame building blocks (staging, marts,
  dedupe, change-log merges, ranking, sketches, graph components, models).
* ``plans`` -- end-to-end jobs that take a SparkSession and the folder holding
  the feeds and return a result DataFrame.
* ``streaming`` -- Structured Streaming versions of the landing and rollup jobs.
"""

__version__ = "0.1.0"
