"""Customer 360: closed orders joined to customers and published one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import YEAR_FIRST, strict_timestamp
from ..operators.dedup import keep_first
from ..operators.ordering import asc, desc
from ..session import work_dir
from ..sources.landing import wait_for_files
from ..sources.tables import write_table

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_fname", T.StringType()),
    T.StructField("customer_lname", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_street", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("customer_zipcode", T.StringType()),
])

ORDER_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?\z"
JOINED_COLUMNS = ["customer_id", "customer_fname", "customer_lname", "order_id", "order_date"]


def read_orders(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ORDERS).parquet(orders_path(base))


def read_customers(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CUSTOMERS).parquet(f"{base.rstrip('/')}/shoppers.parquet")


def normal_status(col) -> "F.Column":
    return F.upper(F.trim(col))


def closed(orders: DataFrame, status: str = "CLOSED") -> DataFrame:
    """Orders whose status, trimmed and upper-cased, equals ``status``; the status is output normalised."""
    s = normal_status(F.col("order_status"))
    return orders.where(s == F.lit(status.strip().upper())).withColumn("order_status", s)


def join_customers(closed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per closed order with a known customer."""
    c = customers.select("customer_id", "customer_fname", "customer_lname")
    return closed_orders.join(c, closed_orders["order_customer_id"] == c["customer_id"]).select(*JOINED_COLUMNS)


def latest_per_customer(joined: DataFrame) -> DataFrame:
    """The latest order of each customer (order_date as text, then order_id)."""
    return keep_first(joined, ["customer_id"], [desc("order_date"), desc("order_id")])


def without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a customer id that matches no customer; null ids are not orphans."""
    ids = customers.select(F.col("customer_id"))
    o = orders.where(F.col("order_customer_id").isNotNull())
    return o.join(ids, o["order_customer_id"] == ids["customer_id"], "left_anti")


def closed_orders(spark: SparkSession, base: str, status: str = "CLOSED") -> DataFrame:
    return closed(read_orders(spark, base), status)


def customer_orders(spark: SparkSession, base: str) -> DataFrame:
    return join_customers(closed(read_orders(spark, base)), read_customers(spark, base))


def customer_360_lookup(spark: SparkSession, base: str, name: str = "customer_360") -> DataFrame:
    """Publish the lookup as a catalog table keyed by customer_id; a rerun replaces it."""
    df = latest_per_customer(customer_orders(spark, base))
    write_table(df.repartition("customer_id").sortWithinPartitions("customer_id"), name,
                work_dir(spark, "customer_360_lookup"))
    return spark.table(name)


def orphan_orders(spark: SparkSession, base: str) -> DataFrame:
    return without_customer(read_orders(spark, base), read_customers(spark, base))


def import_customers_to_table(spark: SparkSession, base: str, name: str = "customers") -> DataFrame:
    """Drop and recreate the customer catalog table from the source table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    write_table(read_customers(spark, base), name, work_dir(spark, "import_customers"))
    return spark.table(name)


def typed_orders(raw: DataFrame) -> DataFrame:
    """Landed order rows with ``order_ts`` and a reject reason for dates that do not parse."""
    whole = strict_timestamp(F.regexp_replace(F.col("order_date"), r"\.\d+$", ""), YEAR_FIRST)
    fraction = F.concat(F.lit("0"), F.regexp_extract("order_date", r"\.\d{1,6}", 0)).cast("decimal(18,6)")
    ts = F.when(F.col("order_date").rlike(ORDER_TIME), whole + F.make_dt_interval(secs=fraction))
    return raw.select(
        *(c for c in raw.columns if c not in ORDERS.names), "order_id", "order_date", ts.alias("order_ts"), "order_customer_id",
        normal_status(F.col("order_status")).alias("order_status"),
    ).withColumn("reject_reason", F.when(F.col("order_ts").isNull(), F.lit("bad_date")))


#: Statuses counted in a customer's profile, with the column of each.
COUNTED_STATUSES = {"CLOSED": "closed_orders", "CANCELED": "canceled_orders", "SUSPECTED_FRAUD": "suspected_fraud_orders"}


def order_profiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer with counts of different orders, the first and last order time and the latest status.

    Orders are reduced to one row each before they are counted, so redelivered rows count once and a
    customer with very many orders is counted by many tasks.
    """
    known = orders.where("order_customer_id is not null")
    each = known.groupBy("order_customer_id", "order_id").agg(
        F.min("order_ts").alias("first"), F.max("order_ts").alias("last"),
        *(F.max(F.col("order_status") == status).alias(name) for status, name in COUNTED_STATUSES.items()))
    totals = each.groupBy("order_customer_id").agg(
        F.count("*").alias("orders"), *(F.count_if(name).alias(name) for name in COUNTED_STATUSES.values()),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    latest = keep_first(known.select("order_customer_id", "order_ts", "order_id", "order_status"), ["order_customer_id"],
                        [desc("order_ts"), desc("order_id"), asc("order_status")])
    profiles = totals.join(latest.select("order_customer_id", F.col("order_status").alias("last_status")), "order_customer_id")
    names = customers.select("customer_id", "customer_fname", "customer_lname")
    return (names.join(profiles, names["customer_id"] == profiles["order_customer_id"], "left").drop("order_customer_id")
            .fillna(0, ["orders", *COUNTED_STATUSES.values()]))


def customer_order_profile(spark: SparkSession, base: str) -> DataFrame:
    """The order history of every customer in one row, for support."""
    orders = typed_orders(read_orders(spark, base)).where("reject_reason is null")
    return order_profiles(orders, read_customers(spark, base))


def retention(orders: DataFrame, until: str) -> DataFrame:
    """By month of first order, how many customers order in each later month up to that of the day ``until``.

    Orders are reduced to one row per customer and month first, so heavy customers cost no more than others.
    """
    last = F.lit(until).cast("date")
    months = orders.where(F.to_date("order_ts") <= last).select(
        "order_customer_id", F.trunc("order_ts", "month").alias("month")).distinct()
    first = months.groupBy("order_customer_id").agg(F.min("month").alias("cohort"))
    months_between = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = months.join(first, "order_customer_id").groupBy("cohort", months_between.alias("month_no")).agg(
        F.count("*").alias("active"))
    cohorts = first.groupBy("cohort").agg(F.count("*").alias("customers"))
    ends = 12 * (F.year(last) - F.year("cohort")) + F.month(last) - F.month("cohort")
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), ends)).alias("month_no"))
    return grid.join(active, ["cohort", "month_no"], "left").fillna(0, ["active"]).select(
        "cohort", "month_no", "customers", "active", (F.col("active") / F.col("customers")).alias("share"))


def customer_retention(spark: SparkSession, base: str, until: str = "2025-06-30") -> DataFrame:
    """Retention over all accepted orders of known customers."""
    orders = typed_orders(read_orders(spark, base)).where("reject_reason is null")
    known = read_customers(spark, base).select(F.col("customer_id").alias("order_customer_id"))
    return retention(orders.join(known, "order_customer_id", "left_semi"), until)


CLOSED_ORDERS_SQL = """
SELECT order_id, order_date, order_customer_id, upper(trim(order_status)) AS order_status
FROM web_orders WHERE upper(trim(order_status)) = 'CLOSED'
"""

CUSTOMER_ORDERS_SQL = f"""
SELECT s.customer_id, s.customer_fname, s.customer_lname, o.order_id, o.order_date
FROM ({CLOSED_ORDERS_SQL}) o JOIN shoppers s ON o.order_customer_id = s.customer_id
"""

CUSTOMER_360_SQL = f"""
SELECT customer_id, customer_fname, customer_lname, order_id, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) rn
  FROM ({CUSTOMER_ORDERS_SQL})) WHERE rn = 1
"""

ORPHAN_ORDERS_SQL = """
SELECT * FROM web_orders o WHERE order_customer_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.order_customer_id)
"""

IMPORT_CUSTOMERS_SQL = "SELECT * FROM shoppers"

INGESTED_ORDERS_SQL = r"""
SELECT order_id, order_date,
  CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
       THEN try_strptime(regexp_replace(order_date, '\.\d+$', ''), '%Y-%m-%d %H:%M:%S')
         + to_microseconds(CAST(rpad(substr(regexp_extract(order_date, '\.(\d+)$', 1), 1, 6), 6, '0') AS BIGINT)) END AS order_ts,
  order_customer_id, upper(trim(order_status)) AS order_status
FROM web_orders
WHERE CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
       THEN try_strptime(regexp_replace(order_date, '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') END IS NOT NULL
"""

# DuckDB reference: one row per customer with order counts, times and the latest status.
ORDER_PROFILE_SQL = f"""
WITH o AS ({INGESTED_ORDERS_SQL}),
n AS (SELECT order_customer_id AS id, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE order_status = 'CLOSED') AS closed,
  count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELED') AS canceled,
  count(DISTINCT order_id) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS suspected,
  min(order_ts) AS first_order, max(order_ts) AS last_order FROM o GROUP BY 1),
l AS (SELECT order_customer_id AS id, order_status, row_number() OVER (PARTITION BY order_customer_id
  ORDER BY order_ts DESC, order_id DESC, order_status NULLS LAST) AS rn FROM o)
SELECT s.customer_id, s.customer_fname, s.customer_lname, coalesce(n.orders, 0) AS orders,
  coalesce(n.closed, 0) AS closed_orders, coalesce(n.canceled, 0) AS canceled_orders,
  coalesce(n.suspected, 0) AS suspected_fraud_orders, n.first_order, n.last_order, l.order_status AS last_status
FROM shoppers s LEFT JOIN n ON s.customer_id = n.id LEFT JOIN l ON s.customer_id = l.id AND l.rn = 1
"""

INGESTED = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])


def ingest_orders(spark: SparkSession, landing: str, out_dir: str) -> DataFrame:
    """Ingest every order file landed in ``landing`` not yet read; return the whole typed order table."""
    from ..sources.landing import ingest, landed_stream, read_ingested

    stream = landed_stream(spark, landing, ORDERS)
    ingest(stream, typed_orders, "reject_reason", f"{out_dir}/orders", f"{out_dir}/order_rejects",
           f"{out_dir}/_checkpoints/orders")
    return read_ingested(spark, f"{out_dir}/orders", INGESTED)


def run_customer_360(spark: SparkSession, landing: str, customers: DataFrame, out_dir: str,
                     status: str = "CLOSED") -> DataFrame:
    """The daily job as one plan: ingest landed orders, refresh customers, join, publish.

    Writes the customer table copy, the joined order table and the keyed lookup
    (overwritten on each run) and returns the lookup.
    """
    orders = ingest_orders(spark, landing, out_dir)
    customers.write.mode("overwrite").parquet(f"{out_dir}/customers")
    joined = join_customers(closed(orders.drop("order_ts")), spark.read.parquet(f"{out_dir}/customers"))
    joined.write.mode("overwrite").parquet(f"{out_dir}/customer_orders")
    lookup = latest_per_customer(spark.read.parquet(f"{out_dir}/customer_orders"))
    lookup.repartition("customer_id").sortWithinPartitions("customer_id").write.mode("overwrite").parquet(
        f"{out_dir}/customer_360")
    return spark.read.parquet(f"{out_dir}/customer_360")


def orders_path(base: str) -> str:
    """The orders table: one file or a folder of files."""
    return f"{base.rstrip('/')}/web_orders.parquet"


def ingest_order_files(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The typed order table in ``target``, with files not read before added; a fresh folder starts empty."""
    return ingest_orders(spark, orders_path(base), target or work_dir(spark, "ingest_order_files"))


def customer_360_job(spark: SparkSession, base: str, target: str | None = None, wait_seconds: float = 3600) -> DataFrame:
    """The daily job on ``target``, which keeps what earlier runs ingested; a fresh folder starts empty.

    Waits up to ``wait_seconds`` for the first order file to land, then fails.
    """
    wait_for_files(spark, orders_path(base), wait_seconds)
    return run_customer_360(spark, orders_path(base), read_customers(spark, base),
                            target or work_dir(spark, "customer_360_job"))
