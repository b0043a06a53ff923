"""tidemark: change-feed analytics on Spark.

Reads landed change-feed and page-lookup responses, flattens and cleans them
into tables, checks them, and reports activity over time (busiest 15-minute
slots, rolling windows, per-page and per-editor summaries), as DataFrame
operators that Catalyst plans and Spark runs across a cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
