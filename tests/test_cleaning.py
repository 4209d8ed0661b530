import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import types as T

from fundmart.plans import cleaning
from fundmart.schemas import RAW_SCHEMAS
from fundmart.sources import load_feed
from tests import brute


def _audit(feed):
    return {r["metric"]: r["value"] for r in feed.audit().collect()}


def _nav(spark, rows):
    full = [(i + 1, code, "Fund", d, v) for i, (code, d, v) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMAS["nav_history"])


def test_nav_rule_order(spark):
    # Made-up rows: a bad first row that wins its duplicate, gaps, a bad date.
    raw = _nav(spark, [
        (1, "2024-03-04", -5.0), (1, "01-03-2024", None), (1, "02/03/2024", 10.12346),
        (1, "04/03/2024", 11.0), (1, "2024-03-06", 12.0), (1, "31/02/2024", 9.0),
        (2, "2024-03-01", 0.0)])
    feed = cleaning.tag_nav(raw)
    got = {(r["amfi_code"], r["nav_date"]): r["nav"] for r in feed.clean().collect()}
    assert got == {(1, dt.date(2024, 3, 1)): 10.1235, (1, dt.date(2024, 3, 2)): 10.1235,
                   (1, dt.date(2024, 3, 4)): 10.1235, (1, dt.date(2024, 3, 6)): 12.0}
    assert _audit(feed) == {"raw_rows": 7, "bad_dates": 1, "duplicates": 1, "invalid_nav": 2,
                            "unfillable": 1, "clean_rows": 4}


def test_transaction_rule_order(spark):
    # Made-up transactions that each trip one rule.
    ts = dt.datetime(2024, 3, 1, 10)
    rows = [
        ("T1", "\tS.I.P.", 100.0, "2024-03-01", "KYC Verified"),
        ("T2", "redeem", -5.0, "01-03-2024", "pending"),
        ("T2", "Redeem", 50.0, "01/03/2024", "PENDING"),
        ("T1", "sip", 999.0, "2024-03-02", "verified"),
        ("T3", "switch", 10.0, "2024-03-01", "unknown"),
        ("T4", "Lump Sum", 10.0, "2024-03-01", "unknown"),
        ("T5", "LUMPSUM", 10.0, "31/02/2024", "rejected"),
        ("T6", "lumpsum", None, "2024-03-01", "rejected"),
        ("T7", "sip", float("nan"), "2024-03-01", "rejected"),
    ]
    raw = spark.createDataFrame(
        [(i + 1, t, "INV1", 1, ty, a, d, k, None, ts) for i, (t, ty, a, d, k) in enumerate(rows)],
        RAW_SCHEMAS["investor_transactions"])
    feed = cleaning.tag_transactions(raw)
    got = sorted((r["transaction_id"], r["transaction_type"], r["amount"], r["kyc_status"])
                 for r in feed.clean().collect())
    assert got == [("T1", "SIP", 100.0, "Verified"), ("T2", "Redemption", 50.0, "Pending")]
    audit = _audit(feed)
    assert audit["raw_rows"] == 9 and audit["clean_rows"] == 2
    assert audit["missing_amount"] == 2
    for m in ("unmapped_type", "unmapped_kyc", "bad_dates", "invalid_amount", "duplicates"):
        assert audit[m] == 1
    rejected = {r["line_no"]: r["reason"] for r in feed.rejects().collect()}
    assert rejected[4] == "duplicate" and rejected[2] == "invalid_amount"


def test_performance_rule_order(spark):
    # Made-up performance rows with missing, junk and out-of-band values.
    rows = [
        (1, "2024-01-01", "N/A", "10", "1", 1.0),
        (1, "01-01-2024", "150", "-80", "1", 2.5),
        (1, "01/02/2024", "150.01", "10", "1", 0.09),
        (1, "2024-02-01", "5", "5", "1", 3.0),
        (2, "2024-01-01", "abc", "5", "1", 1.0),
        (2, "2024-02-01", "5", "5", "1", None),
    ]
    raw = spark.createDataFrame([(i + 1, c, d, a, b, e, x, 100.0) for i, (c, d, a, b, e, x) in
                                 enumerate(rows)], RAW_SCHEMAS["scheme_performance"])
    feed = cleaning.tag_performance(raw)
    got = sorted((r["amfi_code"], r["period_end_date"], r["is_return_anomaly"],
                  r["is_expense_ratio_out_of_range"]) for r in feed.clean().collect())
    assert got == [(1, dt.date(2024, 1, 1), False, False), (1, dt.date(2024, 2, 1), True, True),
                   (2, dt.date(2024, 2, 1), False, False)]
    audit = _audit(feed)
    assert audit["non_numeric_returns_1y_pct"] == 1
    assert audit["dropped_for_returns"] == 2
    assert audit["return_anomalies"] == 1
    assert audit["expense_ratio_flags"] == 2
    assert audit["duplicates"] == 1 and audit["clean_rows"] == 3


def _frame(rows, cols):
    return pd.DataFrame([r.asDict() for r in rows], columns=cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for name, tagger, ref in (("nav_history", cleaning.tag_nav, brute.clean_nav),
                              ("investor_transactions", cleaning.tag_transactions,
                               brute.clean_transactions),
                              ("scheme_performance", cleaning.tag_performance,
                               brute.clean_performance)):
        raw = load_feed(spark, d, name)
        feed = tagger(raw)
        expected, counts = ref(raw.toPandas())
        got = _frame(feed.clean().collect(), list(feed.columns))
        key = list(got.columns[:2])
        got = got.sort_values(key).reset_index(drop=True)
        expected = expected[list(got.columns)].sort_values(key).reset_index(drop=True)
        assert len(got) == len(expected), name
        pd.testing.assert_frame_equal(got.astype(object), expected.astype(object),
                                      check_dtype=False, obj=name)
        audit = _audit(feed)
        for metric, value in counts.items():
            assert audit[metric] == value, (name, metric)
        rejects = feed.rejects().count()
        assert audit["raw_rows"] == audit["clean_rows"] + rejects


def test_rule_reports(spark, small_dir):
    feeds = {n: load_feed(spark, small_dir, n) for n in
             ("nav_history", "investor_transactions", "scheme_performance")}
    dates = cleaning.parse_dates_report(feeds)
    total = sum(r["num_rows"] for r in dates.collect())
    assert total == sum(f.count() for f in feeds.values())
    assert dates.select("raw_text").distinct().count() == dates.count()
    returns = cleaning.coerce_returns_report(feeds["scheme_performance"]).collect()
    n = feeds["scheme_performance"].count()
    for r in returns:
        assert r["numeric_values"] + r["missing_values"] + r["non_numeric_values"] == n
    std = cleaning.standardize_report(feeds["investor_transactions"]).collect()
    assert sum(r["num_rows"] for r in std if r["column_name"] == "kyc_status") == \
        feeds["investor_transactions"].count()


def test_first_line_per_transaction_ignores_layout(spark, small_dir):
    raw = load_feed(spark, small_dir, "investor_transactions")
    a = cleaning.first_line_per_transaction(raw)
    b = cleaning.first_line_per_transaction(raw.repartition(7, "line_no").orderBy("amount"))
    assert a.count() == raw.select("transaction_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_feed_schema(spark):
    empty = spark.createDataFrame([], RAW_SCHEMAS["nav_history"])
    feed = cleaning.tag_nav(empty)
    assert feed.clean().count() == 0
    assert isinstance(feed.clean().schema["nav_date"].dataType, T.DateType)
