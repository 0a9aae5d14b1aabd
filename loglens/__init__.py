"""loglens: web access-log analytics on Spark.

Turns raw tab-separated access logs into typed, day-partitioned records,
enriches them with place (exact IP or IP range), browser and platform, and
reports referer rankings, visitor activity and retention.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark's native expressions.
"""
