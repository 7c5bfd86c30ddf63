"""Hand-worked cases for the operators whose meaning is easy to get wrong."""

import datetime as dt
import decimal
import threading

import pytest
from pyspark.sql import functions as F

from tallyline.functions.numbers import rounded_mean
from tallyline.functions.text import concat_text, initcap_words, nth_position, number_to_text, text_after_nth
from tallyline.operators.dedup import keep_first
from tallyline.operators.joins import not_in
from tallyline.operators.numbering import global_row_number, ranks_within
from tallyline.operators.ordering import asc, desc
from tallyline.operators.reshape import pivot_count, pivot_sum, unpivot_present
from tallyline.operators.upsert import keyed_upsert
from tallyline.plans.customers import typed_orders
from tallyline.plans.fraud.load import clean_transactions
from tallyline.plans.fraud.messages import decode, run_decode
from tallyline.plans.fraud.profile import card_profile_rows
from tallyline.plans.fraud.scores import parse_scores, rejected_lines
from tallyline.plans.workforce.changes import business_hours_flags
from tallyline.session import work_dir
from tallyline.sources.files import read_csv, write_csv
from tallyline.sources.landing import wait_for_files


def _txns(spark, rows):
    return spark.createDataFrame(
        [(c, m, decimal.Decimal(a), "00001", 1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), "GENUINE")
         for c, m, a, h in rows],
        "card_id long, member_id long, amount decimal(18,3), postcode string, pos_id long, "
        "transaction_dt timestamp_ntz, status string")


def test_ucl_uses_sample_deviation_of_the_ten_latest(spark):
    scores = spark.createDataFrame([(1, 300.0), (2, 300.0)], "member_id long, score double")
    t = _txns(spark, [(10, 1, 10, 1), (10, 1, 20, 2), (10, 1, 30, 3)]
              + [(20, 2, 100, h) for h in range(2, 12)] + [(20, 2, 9000, 1)] + [(30, 1, 5, 1)])
    got = {r.card_id: r.ucl for r in card_profile_rows(t, scores).collect()}
    assert got == {10: 50.0, 20: 100.0, 30: None}


def test_member_without_score_has_no_profile(spark):
    scores = spark.createDataFrame([(1, 300.0)], "member_id long, score double")
    t = _txns(spark, [(10, 2, 10, 1), (10, 2, 20, 2)])
    assert card_profile_rows(t, scores).count() == 0


def test_staging_load_rules(spark):
    rows = [(1, 5, 100, 857, 9, "01-02-2025 10:00:00  ", " fraud "),
            (1, 5, 200, 857, 9, "01-02-2025 10:00:00", "GENUINE"),
            (1, 5, 300, 857, 9, "31-02-2025 10:00:00", "GENUINE"),
            (1, 5, None, 857, 9, "02-02-2025 10:00:00", "GENUINE"),
            (1, 5, 100, None, 9, "1-02-2025 10:00:00", "GENUINE")]
    staged = spark.createDataFrame(rows, "card_id long, member_id long, amount int, postcode int, pos_id long, "
                                         "transaction_dt string, status string")
    got = clean_transactions(staged).collect()
    assert len(got) == 1
    assert got[0].amount == decimal.Decimal("200.000") and got[0].postcode == "00857"


def test_score_lines(spark):
    # Made-up score lines: a valid padded id, a space for the comma, N/A, a carriage return, a repeat.
    lines = spark.createDataFrame(
        [(1, "000000000000123,250"), (2, "000000000000124 300"), (3, "000000000000125,N/A"),
         (4, "000000000000126,199\r"), (5, "000000000000123,260")], "line_no long, line string")
    assert {r.member_id: r.score for r in parse_scores(lines).collect()} == {123: 260.0, 126: 199.0}
    assert sorted(r.line_no for r in rejected_lines(lines).collect()) == [2, 3]


def test_message_reject_reasons(spark):
    # Made-up swipe messages: broken JSON, no card, a month-first date, both spellings.
    values = ['{"card_id": 1, "amount": 2', '{"amount": 2, "transaction_dt": "2025-07-01 10:00:00"}',
              '{"card_id": 1, "amount": 2, "transaction_dt": "11/02/2020"}',
              '{"card_id": 1, "member_id": "0007", "amount": 2.5, "post_code": 9, "transc_dt": "01-07-2025 10:00:00"}']
    msgs = spark.createDataFrame([(i, bytearray(v, "utf-8")) for i, v in enumerate(values)], "msg_id long, value binary")
    msgs = msgs.withColumn("broker_ts", F.lit(None).cast("timestamp_ntz"))
    got = {r.msg_id: r for r in decode(msgs).collect()}
    assert [got[i].reason for i in range(4)] == ["bad_json", "no_card", "bad_time", None]
    assert got[3].member_id == 7 and got[3].postcode == "00009"
    assert got[3].transaction_dt == dt.datetime(2025, 7, 1, 10)


def test_not_in_and_not_exists_differ_on_nulls(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(1,)], "k long")
    right_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted(r.k for r in not_in(left, right, "k", "k").collect()) == [2]
    assert not_in(left, right_null, "k", "k").count() == 0
    assert not_in(left, right.limit(0), "k", "k").count() == 3
    anti = left.alias("l").join(right.alias("r"), F.col("l.k") == F.col("r.k"), "left_anti")
    assert sorted((r.k for r in anti.collect()), key=lambda v: (v is None, v)) == [2, None]


def test_dedup_null_order(spark):
    df = spark.createDataFrame([(1, None, None), (1, decimal.Decimal("0.10"), dt.date(2020, 1, 1))],
                               "id long, c decimal(2,2), d date")
    assert keep_first(df, ["id"], [asc("c")]).first().c == decimal.Decimal("0.10")
    assert keep_first(df, ["id"], [desc("d", "first")]).first().d is None


def test_upsert_is_idempotent_and_prefers_fresh_ties(spark):
    target = spark.createDataFrame([(1, 5, "old"), (2, 5, "keep")], "k long, t long, v string")
    updates = spark.createDataFrame([(1, 5, "new"), (3, 1, "add")], "k long, t long, v string")
    once = keyed_upsert(target, updates, ["k"], [desc("t"), desc("_fresh")])
    twice = keyed_upsert(once, updates, ["k"], [desc("t"), desc("_fresh")])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {1: "new", 2: "keep", 3: "add"}


def test_global_row_number_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    got = global_row_number(df, [asc("x")], "n", partitions=7).collect()
    assert sorted(r.n for r in got) == list(range(1, 5001))
    assert all(r.n == r.x + 1 for r in got)


def test_text_helpers(spark):
    df = spark.createDataFrame([("111.222.3333", decimal.Decimal("0.30"), "abc@mail.com", None),
                                ("011.22.3333.444444", decimal.Decimal("0.05"), "x", "b"),
                                ("12345", decimal.Decimal("0.00"), None, None)],
                               "p string, c decimal(2,2), e string, f string")
    out = df.select(nth_position(F.col("p"), ".", 2).alias("d"), text_after_nth(F.col("p"), ".", 2).alias("s"),
                    number_to_text(F.col("c")).alias("t"), initcap_words(F.col("e")).alias("i"),
                    concat_text(F.col("f"), F.lit(" "), F.col("e")).alias("n")).collect()
    assert [(r.d, r.s, r.t) for r in out] == [(8, "3333", ".3"), (7, "3333.444444", ".05"), (0, "12345", "0")]
    assert [r.i for r in out] == ["Abc@Mail.Com", "X", None]
    assert [r.n for r in out] == [" abc@mail.com", "b x", " "]
    assert df.select(F.lpad(number_to_text(F.col("c")), 5, "0")).first()[0] == "000.3"


def test_positions_from_any_start(spark):
    df = spark.createDataFrame([("515.123.4567",), ("12345",), ("",), (None,), ("a..b",)], "p string")
    starts = [(5, 1), (4, 2), (-1, 1), (-1, 2), (-6, 1), (0, 1), (13, 1), (-13, 1)]
    got = df.select(*(nth_position(F.col("p"), ".", n, start) for start, n in starts)).collect()
    assert tuple(got[0]) == (8, 8, 8, 4, 4, 0, 0, 0)
    assert tuple(got[1]) == tuple(got[2]) == (0,) * 8 and tuple(got[3]) == (None,) * 8
    text, sub = "abcabcabab", "ab"  # sub-texts of two letters, found from the end too
    places = [n + 1 for n in range(len(text)) if text.startswith(sub, n)]
    one = spark.createDataFrame([(text,)], "p string")
    for start in range(-len(text), len(text) + 1):
        limit = len(text) + start + 1
        want = [p for p in places if p >= start] if start > 0 else [p for p in places[::-1] if p <= limit] if start else []
        row = one.select(*(nth_position(F.col("p"), sub, n, start) for n in (1, 2))).first()
        assert list(row) == [*want, 0, 0][:2], start


def test_means_are_rounded_once(spark):
    # The mean of 10,000 zeros and one 49.9999995... lies just below half a cent.
    df = spark.createDataFrame([(decimal.Decimal("50.00"),)] + [(decimal.Decimal("0.00"),)] * 10_000, "salary decimal(8,2)")
    assert df.agg(rounded_mean("salary")).first()[0] == decimal.Decimal("0.00")
    assert df.limit(0).agg(rounded_mean("salary")).first()[0] is None


def test_ranks_within_groups(spark):
    rows = [(g, v, n) for n, (g, v) in enumerate(
        [("a", 9), ("a", 9), ("a", 7), ("a", None), (None, 1), (None, 1), ("b", 5)] + [("c", n % 7) for n in range(200)])]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    got = {r.id: (r.row_num, r.rnk, r.dense_rnk) for r in ranks_within(df, "g", desc("v", "first"), [asc("id")]).collect()}
    high = {n: float("inf") if v is None else v for _, v, n in rows}
    for g, _, n in rows:
        before = [m for h, _, m in rows if h == g and high[m] > high[n]]
        ties = sum(h == g and high[m] == high[n] and m < n for h, _, m in rows)
        assert got[n] == (len(before) + ties + 1, len(before) + 1, len({high[m] for m in before}) + 1)


def test_order_times_keep_their_fraction(spark):
    times = ["2025-01-02 10:00:00.75", "2025-01-02 10:00:00", "2025-01-02 10:00:00.1234567", "2025-01-02 10:00:00.", "x.5"]
    orders = spark.createDataFrame([(n, t, 1, "closed ") for n, t in enumerate(times)],
                                   "order_id long, order_date string, order_customer_id long, order_status string")
    at = dt.datetime(2025, 1, 2, 10)
    assert [r.order_ts for r in typed_orders(orders).orderBy("order_id").collect()] == [
        at.replace(microsecond=750_000), at, at.replace(microsecond=123_456), None, None]


def test_csv_writes_nulls_as_nothing(spark):
    df = spark.createDataFrame([(1, None, ""), (2, r"\N", None), (3, "a,b", '"')], "id long, a string, b string")
    path = work_dir(spark, "csv")
    write_csv(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ['1,,""', r"2,\N,", '3,"a,b","\\""']
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_messages_are_decoded_into_two_tables(spark):
    # Made-up swipe messages, one of them broken.
    values = ['{"card_id": 1, "amount": 2', '{"card_id": 1, "amount": 2, "transaction_dt": "2025-07-01 10:00:00"}']
    msgs = spark.createDataFrame([(i, bytearray(v, "utf-8")) for i, v in enumerate(values)], "msg_id long, value binary")
    paths = run_decode(msgs.withColumn("broker_ts", F.lit(None).cast("timestamp_ntz")), work_dir(spark, "decoded"))
    reject = spark.read.parquet(paths["rejects"]).select("msg_id", "raw", "reason").collect()
    assert [tuple(r) for r in reject] == [(0, values[0], "bad_json")]
    assert [r.msg_id for r in spark.read.parquet(paths["accepted"]).collect()] == [1]


def test_a_job_waits_for_its_file(spark, tmp_path):
    with pytest.raises(TimeoutError):
        wait_for_files(spark, str(tmp_path / "orders"), 0.2, 0.1)
    landing = threading.Timer(0.5, lambda: (tmp_path / "orders").write_text("1"))
    landing.start()
    wait_for_files(spark, str(tmp_path / "orders"), 30, 0.1)
    landing.join()


def test_pivots_and_unpivot(spark):
    df = spark.createDataFrame([("a", "X", 1), ("a", "Y", None), ("b", "X", 2)], "g string, k string, v int")
    counts = {r.g: (r.x, r.z) for r in pivot_count(df, ["g"], "k", ["X", "Z"], ["x", "z"]).collect()}
    sums = {r.g: (r.x, r.z) for r in pivot_sum(df, ["g"], "k", ["X", "Z"], ["x", "z"], "v").collect()}
    assert counts == {"a": (1, 0), "b": (1, 0)} and sums == {"a": (1, None), "b": (2, None)}
    long = unpivot_present(spark.createDataFrame([(1, "", None, "v")], "id long, a string, b string, c string"),
                           ["id"], ["a", "b", "c"]).collect()
    assert [(r.attribute, r.value) for r in long] == [("c", "v")]


def test_business_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 7, 4, 18, 0, 59),), (dt.datetime(2025, 7, 4, 18, 1),),
                                (dt.datetime(2025, 7, 5, 12, 0),), (dt.datetime(2025, 7, 4, 7, 59),)],
                               "ts timestamp_ntz")
    assert [r.flagged for r in business_hours_flags(df, "ts").collect()] == [False, True, True, True]
