"""pinsight: batch and streaming analytics for social-media post data on Spark.

Posts arrive as JSON messages on a topic, are archived to a raw lake, cleaned
in batch and on streams, and summarised per category and time window.
"""

__version__ = "0.1.0"
