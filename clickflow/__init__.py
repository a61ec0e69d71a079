"""clickflow: daily clickstream ETL and log analytics on Spark.

The package turns raw collector feeds (nested JSON click and procedure
events, landing-folder listings, stored audit rows, weather CSVs) into flat
tables, visitor sessions, count audits and reports, using only Spark
DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
