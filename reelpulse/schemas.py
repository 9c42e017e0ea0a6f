"""Declared schemas.  Nothing in reelpulse infers a schema from data."""

from pyspark.sql import types as T

# A topic record with its envelope: key, payload, event time, partition, offset.
RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

# One catalog export line.
CATALOG_LINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Logged read-side request.
API_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
])

# Required payload fields and their JSON kinds.
VIEW_FIELDS = {"_id": "integer", "title": "string", "view_category": "string"}
LIKE_FIELDS = {"_id": "integer", "score": "number"}
CATALOG_FIELDS = {"id": "integer", "original_title": "string", "adult": "boolean"}

VIEW = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("view_category", T.StringType()),
])

LIKE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

REJECT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
