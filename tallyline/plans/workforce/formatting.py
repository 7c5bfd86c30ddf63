"""Text and date renderings of staff and shopper fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.dates import upper_format
from ...functions.text import concat_text, initcap_words, nth_position, number_to_text, text_after_nth
from ..customers import read_customers
from .tables import DEDUP_STAFF_SQL, clean_staff

EMAIL_DOMAIN = "@staff.example"


def staff_name_formats(spark: SparkSession, base: str) -> DataFrame:
    s = clean_staff(spark, base)
    address = F.concat(F.lower("email"), F.lit(EMAIL_DOMAIN))
    return s.select(
        "employee_id",
        concat_text(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        address.alias("email_address"),
        F.upper(address).alias("email_upper"),
        initcap_words(address).alias("email_initcap"),
        F.substr(F.col("last_name"), F.lit(1), F.lit(3)).alias("last3"),
    )


def phone_positions(s: DataFrame) -> DataFrame:
    """Where the dots of phone numbers stand, searched from either end, and the local number after the last dot."""
    searches = {"dot_from_5": (5, 1), "dot2_from_4": (4, 2), "last_dot": (-1, 1), "dot2_from_end": (-1, 2), "dot_back_from_6": (-6, 1)}
    return s.select("employee_id", *(nth_position(F.col("phone_number"), ".", n, start).alias(name)
                                     for name, (start, n) in searches.items()),
                    F.substring_index("phone_number", ".", -1).alias("local_number"))


def staff_phone_positions(spark: SparkSession, base: str) -> DataFrame:
    return phone_positions(clean_staff(spark, base))


def staff_phone_commission_text(spark: SparkSession, base: str) -> DataFrame:
    s = clean_staff(spark, base)
    text = number_to_text(F.col("commission_pct"))
    return s.select(
        "employee_id",
        nth_position(F.col("phone_number"), ".", 2).cast("int").alias("dot2"),
        text_after_nth(F.col("phone_number"), ".", 2).alias("phone_suffix"),
        text.alias("commission_text"),
        F.length(text).cast("int").alias("commission_len"),
        F.lpad(text, 5, "0").alias("commission_pad"),
    )


def commission_defaults(spark: SparkSession, base: str, default_rate: str = "0.15") -> DataFrame:
    s = clean_staff(spark, base)
    rate = F.coalesce(F.col("commission_pct"), F.lit(default_rate).cast("decimal(2,2)"))
    return s.select("employee_id", "salary", rate.alias("rate"),
                    (F.col("salary") * rate).cast("decimal(11,4)").alias("commission_amount"))


def salary_bands(spark: SparkSession, base: str) -> DataFrame:
    s = clean_staff(spark, base)
    band = (F.when(F.col("salary").isNull(), "unknown").when(F.col("salary") < 5000, "low")
            .when(F.col("salary") < 10000, "mid").otherwise("high"))
    return s.select("employee_id", "salary", band.alias("band"))


def hire_date_formats(spark: SparkSession, base: str) -> DataFrame:
    s = clean_staff(spark, base)
    short = upper_format(F.col("hire_date"), "d-MMM-yyyy")
    return s.select(
        "employee_id", "hire_date",
        F.date_format("hire_date", "yyyy/dd/MM").alias("ymd"),
        upper_format(F.col("hire_date"), "dd/MMM/yyyy").alias("dmy"),
        upper_format(F.col("hire_date"), "EEE").alias("weekday"),
        short.alias("short_text"),
        F.to_date(short, "d-MMM-yyyy").alias("parsed"),
    )


def shopper_name_cleanup(spark: SparkSession, base: str) -> DataFrame:
    c = read_customers(spark, base)
    return c.select(
        "customer_id",
        F.rtrim("customer_fname").alias("fname_rtrim"), F.ltrim("customer_fname").alias("fname_ltrim"),
        F.trim("customer_fname").alias("fname_trim"),
        F.upper("customer_lname").alias("lname_upper"), F.lower("customer_lname").alias("lname_lower"),
    )


DEFAULTS_SQL = f"""
SELECT employee_id, salary, coalesce(commission_pct, CAST(0.15 AS DECIMAL(2,2))) AS rate,
  CAST(salary * coalesce(commission_pct, CAST(0.15 AS DECIMAL(2,2))) AS DECIMAL(11,4)) AS commission_amount
FROM ({DEDUP_STAFF_SQL})
"""

BANDS_SQL = f"""
SELECT employee_id, salary, CASE WHEN salary IS NULL THEN 'unknown' WHEN salary < 5000 THEN 'low'
  WHEN salary < 10000 THEN 'mid' ELSE 'high' END AS band FROM ({DEDUP_STAFF_SQL})
"""

HIRE_FORMATS_SQL = f"""
SELECT employee_id, hire_date, strftime(hire_date, '%Y/%d/%m') AS ymd, upper(strftime(hire_date, '%d/%b/%Y')) AS dmy,
  upper(strftime(hire_date, '%a')) AS weekday, upper(strftime(hire_date, '%-d-%b-%Y')) AS short_text,
  hire_date AS parsed FROM ({DEDUP_STAFF_SQL})
"""

SHOPPER_CLEANUP_SQL = """
SELECT customer_id, rtrim(customer_fname, ' ') AS fname_rtrim, ltrim(customer_fname, ' ') AS fname_ltrim,
  trim(customer_fname, ' ') AS fname_trim, upper(customer_lname) AS lname_upper, lower(customer_lname) AS lname_lower
FROM shoppers
"""
