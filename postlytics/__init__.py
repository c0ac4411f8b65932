"""Spark-native analytics for social-media posts.

Raw JSON posts from a message topic, timeline fetches or search rounds become
typed DataFrames; posts are scored for sentiment, popularity and virality,
their authors' free-text locations are resolved to regions, and reports
describe how a product is received over a whole archive or one micro-batch at
a time.  Every step is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so batch jobs and Structured Streaming share it.
"""

__version__ = "0.1.0"
