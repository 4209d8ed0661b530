"""CSV files: values that must return unchanged, and rows that must not depend on how files are split."""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import Window, functions as F
from pyspark.sql import types as T

from fundmart import jobs
from fundmart.schemas import MISSING_TOKENS
from fundmart.sources import load_csv_feed, load_feed, read_csv, write_csv
from fundmart.sources.delivered import csv_rows

TEXTS = [None, "", '"', '""', "\\N", "\\", " x ", "a,b", "l\nm", "\n", "\r\n", "a\rb", 'q"\n"q', "é李 ", "NULL", "0", "x" * 150]


@pytest.fixture
def split_bytes(spark):
    """Sets the size at which Spark splits files."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def split(size):
        for key in before:
            spark.conf.set(key, str(size))

    yield split
    for key, value in before.items():
        spark.conf.set(key, value)


def test_every_value_returns_unchanged(spark, tmp_path):
    schema = T.StructType([T.StructField("i", T.LongType()), T.StructField("t", T.StringType()), T.StructField("d", T.DateType()),
                           T.StructField("x", T.DoubleType()), T.StructField("b", T.BooleanType())])
    numbers = [None, 0.1, -0.0, 1e300, 5e-324, float("inf"), 123456789.123]
    rows = [(i, t, None if i % 5 == 0 else dt.date(2024, 2, 1 + i), numbers[i % 7], [None, True, False][i % 3]) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{tmp_path}/out")
    assert sorted(map(repr, read_csv(spark, f"{tmp_path}/out", schema).collect())) == sorted(map(repr, df.collect()))
    assert read_csv(spark, f"{tmp_path}/out", schema).schema == schema
    write_csv(df.limit(0), f"{tmp_path}/none")
    assert read_csv(spark, f"{tmp_path}/none", schema).collect() == []


@pytest.mark.parametrize("size,end", [(211, "\n"), (300, "\r\n"), (1 << 20, "\n")])
def test_rows_and_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes, size, end):
    rng = random.Random(size)
    want = []
    for part in range(3):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(["b", "a", "more"])
            for _ in range(40 if part != 1 else 0):
                row = [rng.choice(TEXTS[2:]) for _ in range(3)]
                writer.writerow(row)
                want.append((len(want) + 1, row[1], row[0]))
            out.write(end)  # an empty line is no row
    split_bytes(size)
    found = csv_rows(spark, str(tmp_path), ["a", "b"])
    assert sorted(map(tuple, found.collect())) == want


def test_a_header_that_does_not_fit_is_an_error(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="without"):
        csv_rows(spark, str(tmp_path), ["a", "c"])
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="different"):
        csv_rows(spark, str(tmp_path), ["a", "b"])


def test_missing_tokens_are_null_and_other_text_is_not(spark, tmp_path):
    texts = [*MISSING_TOKENS, " NA", "na", "S,I P"]
    with open(tmp_path / "1.csv", "w", newline="") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_ALL)
        writer.writerow(["amfi_code", "scheme_name", "nav_date", "nav"])
        writer.writerows([[1, t, "2024-01-01", t] for t in texts])
    rows = load_csv_feed(spark, str(tmp_path), "nav_history").orderBy("line_no").collect()
    assert [r.scheme_name for r in rows] == [None] * len(MISSING_TOKENS) + texts[-3:]
    assert [r.line_no for r in rows] == list(range(1, len(texts) + 1)) and not any(r.nav for r in rows)


def test_csv_deliveries_clean_to_the_same_rows_as_the_tables(spark, small_dir, tmp_path, split_bytes):
    cleaners = {"nav_history": (jobs.clean_nav_history, "nav_date", "nav"),
                "investor_transactions": (jobs.clean_investor_transactions, "transaction_date", "amount"),
                "scheme_performance": (jobs.clean_scheme_performance, "period_end_date", "aum_cr")}
    for name in cleaners:
        write_csv(load_feed(spark, small_dir, name).repartitionByRange(3, "line_no").sortWithinPartitions("line_no")
                  .drop("line_no", "received_at"), f"{tmp_path}/{name}")
    split_bytes(50_000)
    found = jobs.clean_csv_feeds(spark, str(tmp_path)).cache()
    for name, (clean, date, measure) in cleaners.items():
        mine = found.where(F.col("dataset") == name)
        want = clean(spark, small_dir).select("amfi_code", F.col(date).alias("record_date"), F.col(measure).alias("measure"))
        assert mine.select(want.columns).exceptAll(want).isEmpty() and want.exceptAll(mine.select(want.columns)).isEmpty()
        raw = load_feed(spark, small_dir, name).select("line_no", F.rank().over(Window.orderBy("line_no")).alias("source_row"), "amfi_code")
        assert mine.join(raw, ["source_row", "amfi_code"]).count() == mine.count()
