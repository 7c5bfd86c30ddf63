"""The load writes counts that add up, and a busy card's rows to several files."""

import tempfile

from pyspark.sql import functions as F

from tallyline.plans.fraud import load

MANY_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}


def test_written_counts_equal_the_counted_ones_and_a_busy_card_spreads(spark, small):
    staging = load.read_staging(spark, small)
    before = {key: spark.conf.get(key) for key in MANY_TASKS}
    for key, value in MANY_TASKS.items():
        spark.conf.set(key, value)
    try:
        paths = load.run_load(staging, tempfile.mkdtemp(prefix="tallyline-load-"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(spark.read.parquet(paths["load_counts"]).collect()) == sorted(load.load_counts(staging).collect())
    files = spark.read.parquet(paths["transactions"]).select("card_id", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("card_id").count().agg(F.max("count")).first()[0] > 2


def test_latest_transactions_settle_repeats_without_dealing_out_the_history(spark):
    """Swipes made up for the test, each time of a card staged up to three times."""
    rows = [(card, 1, amount, 501, 7, f"{day:02d}-01-2025 10:00:00", "GENUINE")
            for card in (1, 2, None) for day in range(1, 20) for amount in range(day % 3 + 1)]
    staging = spark.createDataFrame(rows, load.STAGING)
    newest = load.latest_transactions(staging, 4)
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    whole = load.clean_transactions(staging).where("day(transaction_dt) > 15")
    assert sorted(map(repr, newest.collect())) == sorted(map(repr, whole.collect()))
