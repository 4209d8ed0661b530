"""Steps that must stay small in each task, or run once, however large the input is."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.operators import assign_dense_keys
from fundmart.plans import cleaning, flows, profiling, warehouse
from fundmart.schemas import RAW_SCHEMAS


@pytest.fixture
def plan(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out
    return text


def test_profiled_rows_are_dealt_out_before_values_are_counted(spark, plan):
    assert "REPARTITION_BY_COL" in plan(profiling.profile_columns({"numbers": spark.range(9)}))


def test_dense_keys_deal_rows_evenly(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed = assign_dense_keys(spark.range(80_000).withColumnRenamed("id", "line_no"), "key", ["line_no"])
        assert keyed.where("key <> line_no + 1").isEmpty()
        rows = [r["n"] for r in keyed.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("key")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(rows) < 1.7 * 80_000 / 8


def test_differing_rows_are_counted_in_one_pass(spark, plan):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "x int")
    differing = warehouse._differing(a, b)
    assert differing.first()[0] == 3 and warehouse._differing(a, a).first()[0] == 0
    assert plan(differing).count("Exchange hashpartitioning") == 1


def test_digests_tell_tables_apart(spark):
    def digest(*rows):
        return spark.createDataFrame(rows, "x int, y int").agg(*warehouse._digest(["x", "y"])).first().asDict()
    rows = [(1, 2), (1, 2), (None, 3)]
    assert digest(*rows) == digest(*reversed(rows))
    for other in ([(1, 2), (None, 3), (None, 3)], [(1, 2), (1, 2), (3, None)], [(1, 2), (2, 1), (None, 3)], rows[1:]):
        assert digest(*other) != digest(*rows)
    table = spark.createDataFrame(rows, "x int, y int")
    found = warehouse._compared(spark, "t", digest(*rows[1:]), table, lambda: table.where("x = 1"))
    assert tuple(found.first()) == ("t", 2, 3, 1)


def test_keyed_transactions_are_written_as_they_were_dealt(spark, small_dir, monkeypatch, plan):
    texts, write = [], warehouse.write_tables
    monkeypatch.setattr(warehouse, "write_tables", lambda tables, *args: texts.extend(map(plan, tables.values())) or write(tables, *args))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        stored = jobs.build_fact_transactions(spark, small_dir)
    finally:
        spark.conf.set(merging, before)
    assert len(texts) == 1 and "REPARTITION_BY_COL" not in texts[0]
    counts = [r["count"] for r in stored.groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count().collect()]
    assert len(counts) == 8 and max(counts) < 2 * sum(counts) / len(counts)


def test_first_lines_are_sorted_only_after_the_shuffle(spark, plan):
    rows = spark.createDataFrame([], RAW_SCHEMAS["investor_transactions"])
    text = plan(cleaning.first_line_per_transaction(spark.range(5).select(*(
        F.col("id").cast("string").cast(f.dataType).alias(f.name) if f.name != "received_at" else F.current_timestamp().alias(f.name)
        for f in rows.schema.fields))))
    assert "Sort" in text and "Sort" not in text[text.index("Exchange"):]


def test_largest_baskets_count_without_being_spread_into_pairs(spark, plan):
    """Nine investors hold nearly every fund. Only the pairs that a tenth holds too have ten common buyers."""
    everything = list(range(1, 301))
    baskets = [(everything, 2), *((everything[:-n], 1) for n in range(1, 8)), ([1, 2, 300], 1), ([2, 299], 1), ([5], 3)]
    found = flows.funds_held_together(spark.createDataFrame(baskets, "funds array<bigint>, investors bigint"))
    assert [tuple(r)[:3] for r in found.collect()] == [(1, 2, 10)]
    assert found.first()["lift"] == pytest.approx(10 * 14 / (10 * 11))
    text = plan(found)
    assert "FlatMapGroupsInArrow" in text and "keys=[amfi_code_a" not in text
