"""edgelens: video-delivery analytics on Spark.

Turns CDN access logs and player session events, as consumed from a message
broker, into per-minute delivery quality, audience KPIs and sessions. Every
operator is a DataFrame -> DataFrame function, so the same code runs on a
static table and on a Structured Streaming source.
"""

__all__ = ["schemas", "runtime"]
