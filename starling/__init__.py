"""starling: a Spark-native marketplace warehouse.

Raw marketplace extracts (geography, customers, sellers, products, orders, order items, payments and
review text) are cleaned, staged with de-duplication and referential checks, and loaded into a star
schema with type 1 and type 2 slowly changing dimensions, generated calendar, clock and indicator
dimensions, and two order-item fact tables.  Every step is a deterministic DataFrame transformation
built from Spark's own functions, so Catalyst plans it and the cluster runs it.

Layout:
  functions/  column expressions (normalization, parsing, calendar, keys)
  operators/  reusable table operators (filters, de-duplication, joins, checks, SCD merges)
  sources/    readers and writers (raw extracts, CSV, text, catalog tables, JDBC)
  plans/      the jobs: cleaning, staging, dimensions, facts, warehouse refresh, reports
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
