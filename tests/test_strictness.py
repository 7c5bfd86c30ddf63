"""Times, messages, text files and published tables keep to the letter of their rules. All values are made up."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline import session
from tallyline.functions.dates import DAY_FIRST, strict_timestamp
from tallyline.plans import customers
from tallyline.plans.fraud import members, scores
from tallyline.plans.fraud.messages import decode
from tallyline.sources.files import read_csv, write_csv


def test_only_whole_texts_with_seconds_below_60_are_times(spark):
    texts = ["01-02-2025 10:00:59", "01-02-2025 10:00:60", "01-02-2025 10:00:59\n", "31-02-2025 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_timestamp(F.col("t"), DAY_FIRST)).collect()
    assert [r[0] for r in got] == [datetime.datetime(2025, 2, 1, 10, 0, 59), None, None, None]


BODY = '"card_id": 1, "transaction_dt": "2025-07-01 10:00:00"'


@pytest.mark.parametrize("text, reason, member", [
    (f'{{{BODY}, "amount": 12.5, "member_id": -7}}', None, -7),
    (f'{{{BODY}, "amount": 12, "member_id": "007"}}', None, 7),
    (f'{{{BODY}, "amount": 12, "member_id": "-7"}} ', None, None),
    (f'{{{BODY}, "amount": "12.5"}}', "no_amount", None),
    (f"{{{BODY}, \"amount\": 1, 'member_id': 7}}", "bad_json", None),
    (f'{{{BODY}, "amount": 1}} and more', "bad_json", None),
    (f'{{{BODY}, "amount": 1}}]', "bad_json", None),
    (f'[{{{BODY}, "amount": 1}}]', "bad_json", None),
    (f'{{{BODY}, "amo', "bad_json", None),
    ('{"card_id": 1, "amount": 1, "transaction_dt": "2025-07-01 10:00:60"}', "bad_time", None),
    ("", "bad_json", None),
    (None, "bad_json", None),
])
def test_messages_are_rejected_for_the_right_reason(spark, text, reason, member):
    row = (1, 0, 0, datetime.datetime(2025, 7, 1), None, text.encode() if text is not None else None)
    schema = "msg_id long, topic_partition int, partition_offset long, broker_ts timestamp_ntz, msg_key string, value binary"
    got = decode(spark.createDataFrame([row], schema)).first()
    assert got.reason == reason and (reason or got.member_id == member)


def test_csv_tells_empty_text_from_null(spark):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "a,\"b\"")], "n long, t string")
    path = tempfile.mkdtemp(prefix="tallyline-csv-") + "/out"
    write_csv(rows, path)
    assert sorted(read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


@pytest.mark.parametrize("publish, name", [
    (customers.customer_360_lookup, "customer_360"), (customers.import_customers_to_table, "customers"),
    (members.load_member_details, "member_details"), (scores.member_score_weekly_job, "member_score")])
def test_a_second_run_replaces_the_table(spark, small, publish, name):
    first = publish(spark, small).count()
    tables = len(spark.catalog.listTables())
    assert publish(spark, small).count() == first == spark.table(name).count() > 0
    assert len(spark.catalog.listTables()) == tables


def test_members_are_imported_once(spark, small):
    target = tempfile.mkdtemp(prefix="tallyline-members-") + "/members"
    assert members.import_member_details(spark, small, target).count() > 0
    before = spark.read.parquet(target).count()
    members.import_member_details(spark, small, target)
    assert spark.read.parquet(target).count() == before


def test_the_package_travels_from_a_local_file(spark, monkeypatch):
    """Also if work folders lie in a store that only Spark reads."""
    sent = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(session, "work_dir", lambda *_: "hdfs://cluster/work")
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: sent.append(path))
    session.ship_package(spark)
    session.ship_package(spark)
    assert len(sent) == 1 and sent[0].startswith(tempfile.gettempdir())
