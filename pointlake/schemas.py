"""Declared schemas of the input tables and of the tables this package writes.

Every read uses one of these schemas, so nothing is inferred: a bucket named
``007`` stays text and a stream read agrees with a batch read.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ULONG = DecimalType(20, 0)

MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("payload", BinaryType()),
        StructField("received_at", TimestampType()),
        StructField("qos", IntegerType()),
        StructField("retain", BooleanType()),
        StructField("dup", BooleanType()),
    ]
)

TAG = StructType([StructField("key", StringType()), StructField("value", StringType())])

VALUE_FIELDS = [
    StructField("value_type", StringType()),
    StructField("value_double", DoubleType()),
    StructField("value_long", LongType()),
    StructField("value_ulong", ULONG),
    StructField("value_bool", BooleanType()),
    StructField("value_string", StringType()),
]
VALUE_COLUMNS = [f.name for f in VALUE_FIELDS]

STORED_POINTS = StructType(
    [
        StructField("write_seq", LongType()),
        StructField("org", StringType()),
        StructField("bucket", StringType()),
        StructField("measurement", StringType()),
        StructField("tags", ArrayType(TAG)),
        StructField("field", StringType()),
        *VALUE_FIELDS,
        StructField("time_ns", LongType()),
        StructField("written_at", TimestampType()),
    ]
)

ORGANIZATIONS = StructType(
    [
        StructField("org_id", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

BUCKETS = StructType(
    [
        StructField("bucket_id", StringType()),
        StructField("org_id", StringType()),
        StructField("name", StringType()),
        StructField("retention_seconds", LongType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

SUBSCRIPTIONS = StructType(
    [
        StructField("sub_id", LongType()),
        StructField("topic_filter", StringType()),
        StructField("org", StringType()),
        StructField("bucket", StringType()),
        StructField("enabled", BooleanType()),
        StructField("created_at", TimestampType()),
    ]
)

# Ingested points: one field of one point per row (long format, so new fields
# never change the schema).
POINTS = StructType(
    [
        StructField("org", StringType()),
        StructField("bucket", StringType()),
        StructField("measurement", StringType()),
        StructField("series_key", StringType()),
        StructField("time_ns", LongType()),
        StructField("day", DateType()),
        StructField("field", StringType()),
        *VALUE_FIELDS,
        StructField("received_at", TimestampType()),
        StructField("msg_id", LongType()),
        StructField("env_idx", IntegerType()),
        StructField("line_idx", IntegerType()),
    ]
)
POINT_COLUMNS = [f.name for f in POINTS.fields]
POINT_PARTITIONS = ["org", "bucket", "measurement", "day"]

REJECTS = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("received_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("env_idx", IntegerType()),
        StructField("n_kept", IntegerType()),
        StructField("payload", BinaryType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECTS.fields]

RECEIPTS = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("topic", StringType()),
    ]
)
RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]

# The store laid out like ingested points, one row per stored write.
STORE = StructType(
    [
        StructField("write_seq", LongType()),
        StructField("org", StringType()),
        StructField("bucket", StringType()),
        StructField("measurement", StringType()),
        StructField("series_key", StringType()),
        StructField("time_ns", LongType()),
        StructField("day", DateType()),
        StructField("field", StringType()),
        *VALUE_FIELDS,
        StructField("written_at", TimestampType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE.fields]
