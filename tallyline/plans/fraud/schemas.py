"""Fixed schemas of the fraud tables, applied on read rather than inferred."""

from pyspark.sql import types as T

STAGING = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("postcode", T.IntegerType()),
    T.StructField("pos_id", T.LongType()),
    T.StructField("transaction_dt", T.StringType()),
    T.StructField("status", T.StringType()),
])

SCORE_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

MEMBERS = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("member_joining_dt", T.TimestampNTZType()),
    T.StructField("card_purchase_dt", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampNTZType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# Fields of one swipe message; both spellings of postcode and time are accepted.
MESSAGE_BODY = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 3)),
    T.StructField("pos_id", T.LongType()),
    T.StructField("postcode", T.LongType()),
    T.StructField("post_code", T.LongType()),
    T.StructField("transaction_dt", T.StringType()),
    T.StructField("transc_dt", T.StringType()),
])

GEO = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])

LOOKUP = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("ucl", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("last_txn_time", T.TimestampNTZType()),
    T.StructField("last_txn_zip", T.StringType()),
])

TRANSACTION_COLUMNS = ["card_id", "transaction_dt", "member_id", "amount", "postcode", "pos_id", "status"]
