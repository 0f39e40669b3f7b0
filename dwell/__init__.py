"""dwell: clickstream page view modelling on Apache Spark.

Decodes enriched web-tracking events, assigns each event to its page view
while handling repeated and conflicting deliveries, and builds the page
views, engagement and visitor tables, all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
