"""logtally: gated, incremental analytics over application logs on Apache Spark.

The library reads landed JSON-lines logs (or log tables already in columns), checks them
against versioned schema contracts and data-quality rules, and computes volume, latency and
error metrics per service, per user plan, per endpoint and per day.  Jobs write their outputs
to partitioned tables that a retry can rewrite without duplicating rows.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from the public DataFrame
API, so Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
