"""postwave: Spark-native analytics over streams of social posts.

Trending hashtags over sliding windows, sentence-level sentiment scoring,
a published and stored feed of located posts, and periodic reports on the
post store.  Every job is written with DataFrames, Spark SQL and Structured
Streaming; the same operators serve batch and streaming.
"""

__version__ = "0.1.0"
