"""A log of the views that are opened, so that the fields people use can be counted and promoted."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.views import View, filtered_with_keys

_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()), T.StructField("at", T.TimestampNTZType()), T.StructField("user_name", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())), T.StructField("filter", T.StringType()),
])
