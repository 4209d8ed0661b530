import math
import os

import duckdb
import pandas as pd
import pytest

from fundmart.plans import cleaning, flows
from fundmart.sources import load_feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("investor_transactions", "scheme_performance"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    return v


def _rows(records, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in records), key=repr)


def _compare(spark_df, duck_df):
    cols = spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], cols)
    want = _rows(duck_df[cols].astype(object).to_dict("records"), cols)
    assert got == want


def test_standardize_categories(spark, folder):
    raw = load_feed(spark, folder, "investor_transactions")
    _compare(cleaning.standardize_report(raw), _duck(folder, cleaning.STANDARDIZE_CATEGORIES_SQL))


def test_coerce_numeric_returns(spark, folder):
    raw = load_feed(spark, folder, "scheme_performance")
    _compare(cleaning.coerce_returns_report(raw), _duck(folder, cleaning.COERCE_NUMERIC_RETURNS_SQL))


def test_first_line_per_transaction(spark, folder):
    raw = load_feed(spark, folder, "investor_transactions")
    _compare(cleaning.first_line_per_transaction(raw),
             _duck(folder, cleaning.FIRST_LINE_PER_TRANSACTION_SQL))


def test_duplicate_transaction_report(spark, folder):
    raw = load_feed(spark, folder, "investor_transactions")
    _compare(flows.duplicate_transaction_report(raw),
             _duck(folder, flows.DUPLICATE_TRANSACTION_REPORT_SQL))


def test_parse_mixed_dates(spark, folder):
    feeds = {n: load_feed(spark, folder, n) for n in
             ("nav_history", "investor_transactions", "scheme_performance")}
    con = duckdb.connect()
    for name in feeds:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(cleaning.PARSE_MIXED_DATES_SQL).df()
    want["parsed_date"] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in want["parsed_date"]]
    got = cleaning.parse_dates_report(feeds)
    cols = got.columns
    assert _rows([r.asDict() for r in got.collect()], cols) == \
        _rows(want[cols].astype(object).to_dict("records"), cols)
