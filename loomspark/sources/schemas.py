"""Declared schemas of the raw tables, so reads never infer types."""

from pyspark.sql import types as T

SHOP_EVENTS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("sourceprodid", T.StringType()),
    T.StructField("ontology", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("userevent", T.StringType()),
    T.StructField("clicked_epoch", T.LongType()),
    T.StructField("source_file", T.StringType()),
])
