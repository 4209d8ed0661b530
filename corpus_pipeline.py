"""Prepares a training corpus: from raw documents to tokens in the order they are read.

Every stage takes the documents that the stage before it kept, as a Parquet table, and
returns a DataFrame. All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundmart import storage
from fundmart.llm import bpe, exact_dedup, jaccard_join, mixing, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on ``labels``, does not call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.score_documents(docs, labels).where("toxicity < 0.5").drop("toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, whatever its white space."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word phrases."""
    groups = jaccard_join.link_documents(docs, words=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to twice, in the order they are read."""
    order = ["mix_block", "mix_order"]
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document. ``read_file, read_row`` sort them into the order of the mix,
    which is the order of the stored rows and not the one in which Spark reads the files."""
    place = docs.select("*", F.col("_metadata.file_name").alias("read_file"), F.col("_metadata.row_index").alias("read_row"))
    return bpe.encode_documents(place, keep=["read_file", "read_row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = storage.job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
