"""Streams and file ingestion read a whole table, be it one file or a folder of files."""

import os
import tempfile

import pytest

from tallyline.plans import customers
from tallyline.streaming import jobs


@pytest.fixture(scope="module")
def spread(spark, small):
    """The smallest tables, with messages and orders dealt over six files in no order."""
    folder = tempfile.mkdtemp(prefix="tallyline-spread-")
    for name in os.listdir(small):
        if name in ("pos_messages.parquet", "web_orders.parquet"):
            spark.read.parquet(os.path.join(small, name)).repartition(6).write.parquet(os.path.join(folder, name))
        else:
            os.symlink(os.path.realpath(os.path.join(small, name)), os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("query", [
    customers.ingest_order_files, customers.customer_360_job, jobs.stream_decode_transactions, jobs.stream_enrich,
    jobs.stream_score_stateful, jobs.stream_update_lookup, jobs.stream_ledger_sink, jobs.fraud_stream_job,
], ids=lambda q: q.__name__)
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, small, spread, query):
    one, many = (sorted(map(repr, query(spark, base).collect())) for base in (small, spread))
    assert one and one == many


def test_late_report_adds_up_to_the_ledger(spark, small):
    report = jobs.stream_late_events_report(spark, small).collect()
    late = {r.msg_id for r in jobs.stream_score_stateful(spark, small).where("is_late").collect()}
    ledger = jobs.stream_ledger_sink(spark, small).collect()
    expected = {}
    for r in ledger:
        counts = expected.setdefault((r.transaction_dt.date(), r.card_id), [0, 0])
        counts[0] += 1
        counts[1] += r.msg_id in late
    assert {(r.day, r.card_id): [r.swipes, r.late_swipes] for r in report} == expected
    assert all(r.late_share == r.late_swipes / r.swipes for r in report)


def test_a_second_ingestion_adds_only_new_files(spark, spread):
    target = tempfile.mkdtemp(prefix="tallyline-orders-")
    first = customers.ingest_order_files(spark, spread, target).count()
    assert customers.ingest_order_files(spark, spread, target).count() == first > 0
