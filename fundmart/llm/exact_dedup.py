"""Exact de-duplication of texts with keyed streaming state.

Every document is reduced to a digest of its normalised text. The digests arrive as a
stream, and a stateful aggregation on disk (RocksDB) keeps, for each digest and without
expiry, how many documents had it and which of them stays: the one with the longest
original text, then the smallest id. Its id and row locator say where the full text is.
Digests that were hit more than once are then checked on the full bytes, so two texts
share a group only if they are identical.

A null text counts as empty. Rows that repeat an id are separate documents; exactly one
row of a group is kept, and a null id stays only if no other id has an equal text of that
length. An empty table gives an empty result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundmart import storage

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise each reserve megabytes that they never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: The largest Bloom filter, 32 MB. With more than about 30 million keys it lets more rows pass.
MOST_FILTER_BITS = 1 << 28


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_hex(body: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(body, 256)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for the jobs run inside the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def filter_before_shuffle(spark: SparkSession, keys: int) -> AbstractContextManager[None]:
    """Lets a Bloom filter of a join's ``keys`` keep other rows out of the shuffle.

    By default Spark filters only very large tables, and only by few keys. The smaller side
    must be a table with a condition, and the key a column or function of the larger one."""
    setting, bits = "spark.sql.optimizer.runtime.bloomFilter.", min(10 * max(keys, 1000), MOST_FILTER_BITS)
    return session_settings(spark, {
        f"{setting}applicationSideScanSizeThreshold": "0", f"{setting}creationSideThreshold": str(1 << 62),
        f"{setting}expectedNumItems": str(max(keys, 1000)), f"{setting}maxNumItems": str(max(keys, 1000)),
        f"{setting}numBits": str(bits), f"{setting}maxNumBits": str(bits)})


def _keep_state(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the digests in ``folder`` through keyed state; one row per digest."""
    arrivals, groups = f"{folder}/arrivals", f"{folder}/groups"
    schema = spark.read.parquet(arrivals).schema
    state = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(arrivals)
             .groupBy("digest")
             .agg(F.max(F.struct("n_chars", "preference", "locator")).alias("keeper"),
                  F.count("*").alias("group_size")))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups}/batch_id={batch_id}")

    with session_settings(spark, STATE_ON_DISK):
        (state.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", f"{folder}/state")
         .trigger(availableNow=True).start().awaitTermination())
    if not storage.exists(spark, groups):
        store(spark.read.parquet(arrivals).groupBy("digest")
              .agg(F.max(F.struct("n_chars", "preference", "locator")).alias("keeper"),
                   F.count("*").alias("group_size")), 0)
    # A digest's counts only rise, so its newest state is the one with the largest count.
    return (spark.read.parquet(groups).groupBy("digest")
            .agg(F.max(F.struct("group_size", "keeper")).alias("last"))
            .select("digest", "last.group_size", "last.keeper"))


def group_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256_hex,
                 files_per_batch: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    ``digest`` maps a normalised text to the state's key. A weak one costs time but not
    correctness: texts that collide are told apart by their full bytes."""
    spark = docs.sparkSession
    folder = storage.job_folder(spark, "exact-dedup")
    ids = F.col(id_col).cast("long")
    texts = docs.select(ids.alias("doc_id"), F.col(text_col).alias("text"))
    body = without_white_space(F.col("text"))
    (texts.select("doc_id", digest(body).alias("digest"),
                  F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                  (-F.col("doc_id")).alias("preference"),
                  F.monotonically_increasing_id().alias("locator"))
     .write.parquet(f"{folder}/arrivals"))
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    hits = _keep_state(spark, folder, files_per_batch).where("group_size > 1")
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits").where("group_size > 1")

    # Copies of one text fold together before the shuffle, however many there are.
    bodies = (texts.select(digest(body).alias("digest"), body.alias("body"))
              .groupBy("digest", "body").agg(F.count("*").alias("n"))
              .join(hits.select("digest"), "digest", "left_semi"))
    collided = bodies.groupBy("digest").agg(F.count("*").alias("bodies")).where("bodies > 1")
    with filter_before_shuffle(spark, hits.count()):
        collided.write.parquet(f"{folder}/collided")
    collided = spark.read.parquet(f"{folder}/collided").select("digest")

    if collided.isEmpty():
        return _decide(arrivals.join(hits, "digest", "left"))
    apart = (texts.select(digest(body).alias("digest"), "doc_id", body.alias("body"),
                          F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                          (-F.col("doc_id")).alias("preference"),
                          F.monotonically_increasing_id().alias("locator"))
             .join(collided, "digest", "left_semi"))
    apart.write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    by_body = apart.groupBy("digest", "body").agg(
        F.max(F.struct("n_chars", "preference", "locator")).alias("keeper"),
        F.count("*").alias("group_size"))
    clean = arrivals.join(collided, "digest", "left_anti").join(hits, "digest", "left")
    return _decide(clean).unionByName(_decide(apart.join(by_body, ["digest", "body"])))


def _decide(rows: DataFrame) -> DataFrame:
    alone = F.col("keeper").isNull()
    return rows.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(-F.col("keeper.preference")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("locator") == F.col("keeper.locator"))).alias("kept"),
        "digest")


def keep_one_copy(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without further copies of a text; all columns stay.

    Where rows repeat both an id and a text, one of them stays."""
    rows = group_copies(docs, id_col=id_col, text_col=text_col)
    folder = storage.job_folder(docs.sparkSession, "exact-dedup-kept")
    rows.write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    by_id = rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
    # Planned as a shuffle at any size: the ids to drop grow with the input.
    odd = by_id.where("n > 1 or n_kept = 0").hint("merge")
    same_id = docs[id_col].cast("long").eqNullSafe(odd["doc_id"])
    plain = docs.join(odd, same_id, "left_anti")
    repeated = by_id.where("n > 1 and n_kept > 0").select("doc_id")
    if repeated.isEmpty():
        return plain
    kept = rows.where("kept").join(repeated, rows["doc_id"].eqNullSafe(repeated["doc_id"]),
                                   "left_semi").select("doc_id", "digest").distinct()
    key = sha256_hex(without_white_space(docs[text_col]))
    again = (docs.withColumn("__digest", key)
             .join(kept, docs[id_col].cast("long").eqNullSafe(kept["doc_id"])
                   & (F.col("__digest") == kept["digest"]), "left_semi")
             .dropDuplicates([id_col, "__digest"]).drop("__digest"))
    return plain.unionByName(again)
