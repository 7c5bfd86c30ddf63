"""Daily order files that may be delivered again: of each day, the latest delivery counts.

A file holds JSON lines: one control record with its day and delivery number, then its orders. Since the control record is always
there, a corrected file without orders still replaces its day. Rows keep the path of their file, and the order table shows those
of one file per day, so it doesn't matter in which order files land, or whether one lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.landing import landed_stream
from .customers import ORDERS, typed_orders

CONTROL = T.StructType([T.StructField("order_day", T.DateType()), T.StructField("delivery", T.IntegerType())])
LINES = T.StructType([*CONTROL.fields, *ORDERS.fields])
COLUMNS = ["order_day", "delivery", "order_id", "order_ts", "order_customer_id", "order_status"]


def take_in_deliveries(spark: SparkSession, landing: str, out_dir: str) -> None:
    """Read every file landed in ``landing`` that wasn't read before, as a stream with its checkpoint in ``out_dir``."""
    lines = landed_stream(spark, landing, LINES, "json").select("*", F.col("_metadata.file_path").alias("file"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("delivery is not null").select("file", "order_day", "delivery").write.mode("overwrite").parquet(
            f"{out_dir}/files/batch_id={batch_id}")
        orders = batch.where("delivery is null").select("file", *ORDERS.fieldNames())
        typed = typed_orders(orders).withColumn("rejected", F.col("reject_reason").isNotNull())
        typed.write.mode("overwrite").partitionBy("rejected").parquet(f"{out_dir}/orders/batch_id={batch_id}")

    (lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


def current_orders(files: DataFrame, orders: DataFrame) -> DataFrame:
    """The orders of each day's latest delivery; of a file that landed twice, one copy."""
    latest = files.groupBy("order_day").agg(F.max_by(F.struct("file", "delivery"), F.struct("delivery", "file")).alias("f"))
    return orders.join(latest.select("order_day", "f.*"), "file").select(*COLUMNS)


def order_deliveries(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Take in what has landed and return the order table kept in ``out_dir``."""
    take_in_deliveries(spark, landing, out_dir)
    files, orders = spark.read.parquet(f"{out_dir}/files"), spark.read.parquet(f"{out_dir}/orders")
    return current_orders(files, orders.where("not rejected"))
