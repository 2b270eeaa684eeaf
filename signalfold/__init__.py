"""signalfold: telemetry analytics on Spark.

Raw access logs, edge requests, OpenTelemetry spans and logs, scraped metric samples, game event
posts, line-protocol exports, flight states and keyboard events become typed tables; DataFrame
operators cover time buckets, gap filling, counter rates, histogram and sketch quantiles, log
search and trace trees; continuous rollups run on Structured Streaming with the same definitions
as their batch forms; ``signalfold.plans`` holds the ready-made reports.
"""

__version__ = "0.1.0"
