"""Runnable corpus jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as
Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundmart.llm import (
    bpe, exact_dedup, html_text, jaccard_join, lexical_search, mixing, neighbours, pii, quality, toxicity, vector_search,
    warc, whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, ignoring white space."""
    rows = exact_dedup.group_copies(_table(spark, data_dir, "documents"))
    return rows.withColumnRenamed("digest", "text_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back record by record."""
    return warc.archive_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), with_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four leading principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten near neighbours of every hundredth vector among all others."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to find leaked test passages."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run reads, how often and in which block."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_weight", "mix_tokens", "mix_block", "mix_pass", "mix_order")


def _fold(folds: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of every fourth document are held out."""
    held_out = _fold(4) == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, _table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of every fifth document are held out."""
    held_out = _fold(5) == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, _table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold personal data or words that give it away."""
    rows = pii.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(pii.KINDS[:-1])]
    return rows.select("doc_id", *counts, F.sha2(pii.spans_text(F.col("base")), 256).alias("base_sha256"),
                       pii.spans_text(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word phrases."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents"))
