import os

from pyspark.sql import functions as F

from fundmart import jobs
from fundmart.operators import assign_dense_keys


def test_keys_are_dense_when_codes_cluster(spark):
    rows = spark.sql("""
        SELECT code, day FROM (SELECT explode(array(5L, 6L, 7L, 900000L)) code),
             (SELECT explode(sequence(1, 40)) day)
        WHERE day % 3 > 0 OR code = 6""").repartition(5)
    got = assign_dense_keys(rows, "k", ["code", "day"]).orderBy("code", "day").collect()
    assert [r.k for r in got] == list(range(1, rows.count() + 1))
    single = assign_dense_keys(spark.range(10, 500, 7), "k", ["id"]).orderBy("id").collect()
    assert [r.k for r in single] == list(range(1, len(single) + 1))


def test_no_rows_give_no_keys(spark):
    empty = spark.range(0).selectExpr("id code", "id day")
    assert assign_dense_keys(empty, "k", ["code", "day"]).count() == 0
    assert assign_dense_keys(empty, "k", ["code"]).count() == 0


def test_years_are_written_by_many_tasks(spark, small_dir):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        stored = jobs.build_fact_nav(spark, small_dir)
    finally:
        spark.conf.set(merging, before)
    tasks = stored.groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count()
    counts = [r["count"] for r in tasks.collect()]
    assert len(counts) == 8 and max(counts) < 2 * sum(counts) / len(counts)
