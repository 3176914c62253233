"""SQL expression helpers for the strings, timestamps and data formats in the feeds.

Helpers take and return Spark SQL strings, so they can be nested and used in `where`, `selectExpr`
and `spark.sql`. A SQL string reaches the JVM in one call, whereas the Column API makes a dozen
calls per operator. That overhead adds up in jobs that build a plan for every micro-batch.
"""
