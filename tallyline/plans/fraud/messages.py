"""Decode raw swipe messages into typed transactions.

A message value is UTF-8 JSON with the fields card_id, member_id, amount, pos_id,
postcode (or post_code) and transaction_dt (or transc_dt); where both spellings
occur the first-named wins. A message is rejected with the first failing reason
of: ``bad_json`` (not a JSON object), ``no_card`` (card_id missing or not an
integer), ``no_amount`` and ``bad_time`` (neither ``yyyy-MM-dd HH:mm:ss`` nor
``dd-MM-yyyy HH:mm:ss``). The same expressions serve the batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.dates import DAY_FIRST, YEAR_FIRST, first_timestamp
from ...operators.filters import rows_where
from ...session import work_dir
from .common import postcode_text
from .schemas import MESSAGE_BODY, MESSAGES

SENTINEL = "end of message"
ACCEPTED_COLUMNS = ["msg_id", "broker_ts", "card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"]


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(f"{base.rstrip('/')}/pos_messages.parquet")


def json_kind(path: str) -> Column:
    """Type of a part of the parsed message, as STRING or BIGINT; null if it is missing."""
    return F.schema_of_variant(F.try_variant_get("_json", path, "variant"))


def decode(messages: DataFrame) -> DataFrame:
    """Every message with its typed fields, ``raw`` text and ``reason`` (null when accepted)."""
    text = F.col("value").cast("string")
    d = messages.select(
        "msg_id",
        "broker_ts",
        "value",
        text.alias("raw"),
        # Parsers ignore what follows a value, so a sentinel after it shows that the message ends there.
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]'))).alias("_json"),
        F.from_json(text, MESSAGE_BODY).alias("_body"),
    )
    member_text = F.col("_body.member_id")
    ts_text = F.coalesce(F.col("_body.transaction_dt"), F.col("_body.transc_dt"))
    d = d.select(
        "msg_id",
        "broker_ts",
        "value",
        "raw",
        # What parses and begins with a brace is an object. The escapes keep line breaks out of the printed plan.
        (F.coalesce(F.col("raw").rlike(r"^[ \t\r\n]*\{"), F.lit(False))
         & F.coalesce(F.try_variant_get("_json", "$[1]", "string") == SENTINEL, F.lit(False))).alias("_object"),
        F.col("_body.card_id").alias("card_id"),
        F.when(member_text.rlike(r"^\d{1,18}\z") | (json_kind("$[0].member_id") == "BIGINT"),
               member_text.try_cast("long")).alias("member_id"),
        F.when(json_kind("$[0].amount") != "STRING", F.col("_body.amount")).alias("amount"),
        F.col("_body.pos_id").alias("pos_id"),
        postcode_text(F.coalesce(F.col("_body.postcode"), F.col("_body.post_code"))).alias("postcode"),
        first_timestamp(ts_text, [YEAR_FIRST, DAY_FIRST]).alias("transaction_dt"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("card_id").isNull(), F.lit("no_card"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(F.col("transaction_dt").isNull(), F.lit("bad_time"))
    )
    return d.withColumn("reason", reason).drop("_object")


def accepted(decoded: DataFrame) -> DataFrame:
    return rows_where(decoded, F.col("reason").isNull(), *decoded.columns)


def rejects(decoded: DataFrame) -> DataFrame:
    return rows_where(decoded, F.col("reason").isNotNull(), "msg_id", "raw", "reason")


def run_decode(messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode all messages once, writing accepted swipes and rejects (msg_id, raw, reason) to two tables."""
    rejected = F.col("reason").isNotNull()
    rows = decode(messages).select(*ACCEPTED_COLUMNS, F.when(rejected, F.col("raw")).alias("raw"), "reason",
                                   rejected.alias("rejected"))
    rows.write.mode("overwrite").partitionBy("rejected").parquet(out_dir)
    return {"accepted": f"{out_dir}/rejected=false", "rejects": f"{out_dir}/rejected=true"}


def decode_pos_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decode the messages into a fresh folder and return the accepted ones."""
    messages, out = read_messages(spark, base), work_dir(spark, "decode_pos_messages")
    run_decode(messages, out)
    # Read through the whole table, which exists even if no message is accepted.
    schema = T.StructType([*decode(messages).select(*ACCEPTED_COLUMNS).schema, T.StructField("rejected", T.BooleanType())])
    return spark.read.schema(schema).parquet(out).where("not rejected").drop("rejected")


# DuckDB reference: every message with its typed fields and raw text.
DECODE_BASE_SQL = r"""
WITH m AS (
  SELECT msg_id, broker_ts, decode(value) AS raw FROM pos_messages
), j AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw::JSON END AS js FROM m
), f AS (
  SELECT msg_id, broker_ts, js, raw,
    CASE WHEN json_type(js, '$.card_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.card_id') AS BIGINT) END AS card_id,
    CASE WHEN json_type(js, '$.member_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.member_id') AS BIGINT)
         WHEN json_type(js, '$.member_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.member_id'), '\d{1,18}')
         THEN CAST(json_extract_string(js, '$.member_id') AS BIGINT) END AS member_id,
    CASE WHEN json_type(js, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(js, '$.amount') AS DECIMAL(18,3)) END AS amount,
    CASE WHEN json_type(js, '$.pos_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.pos_id') AS BIGINT) END AS pos_id,
    coalesce(CASE WHEN json_type(js, '$.postcode') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.postcode') AS BIGINT) END,
             CASE WHEN json_type(js, '$.post_code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(js, '$.post_code') AS BIGINT) END) AS pc,
    coalesce(json_extract_string(js, '$.transaction_dt'), json_extract_string(js, '$.transc_dt')) AS tt
  FROM j
), p AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(tt, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(tt, '%d-%m-%Y %H:%M:%S') END) AS ts
  FROM f
)
SELECT msg_id, broker_ts, card_id, member_id, amount, pos_id,
  CASE WHEN length(CAST(pc AS VARCHAR)) >= 5 THEN CAST(pc AS VARCHAR) ELSE lpad(CAST(pc AS VARCHAR), 5, '0') END AS postcode,
  ts AS transaction_dt, raw,
  CASE WHEN js IS NULL THEN 'bad_json' WHEN card_id IS NULL THEN 'no_card' WHEN amount IS NULL THEN 'no_amount'
       WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM p
"""

# DuckDB reference: accepted messages.
DECODED_MESSAGES_SQL = f"""
SELECT msg_id, broker_ts, card_id, member_id, amount, pos_id, postcode, transaction_dt
FROM ({DECODE_BASE_SQL}) WHERE reason IS NULL
"""

# DuckDB reference: rejected messages with their reason.
REJECTED_MESSAGES_SQL = f"SELECT msg_id, raw, reason FROM ({DECODE_BASE_SQL}) WHERE reason IS NOT NULL"

# DuckDB reference: accepted messages with redeliveries removed (lowest msg_id per value).
INCOMING_SQL = f"""
SELECT * FROM ({DECODE_BASE_SQL}) WHERE reason IS NULL
AND msg_id IN (SELECT min(msg_id) FROM ({DECODE_BASE_SQL}) WHERE reason IS NULL GROUP BY raw)
"""
