"""CSV files of any size, read in file order with the number of every row.

A quoted field can hold line breaks, so a line does not tell on its own whether it begins a
row. Spark's own reader therefore leaves files whole when such fields occur. Here files are
split as plain text: each split counts its quotes, and the counts of the splits before tell
whether it begins inside a field, and with which row. So rows and their numbers are the same
however the files are split, and nothing is sorted or shuffled but rows with line breaks.

Files are ordered by path and each begins with a header. Empty lines between rows are
skipped. Quotes inside a field are doubled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart import storage

LINE_SCHEMA = "file string, split long, line long, inside int, quotes int, rows long, rows_if_inside long, text string"
ROW_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "emptyValue": "", "maxCharsPerColumn": "-1",
               "mode": "PERMISSIVE"}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, and count the quotes and row beginnings up to each line.

    ``inside`` tells whether the quotes before a line leave a field open if the split does not
    begin inside one; ``rows`` counts the rows begun up to the line in that case, and
    ``rows_if_inside`` in the other."""
    at, line, opened, begun = None, 0, 0, np.zeros(2, np.int64)
    for batch in batches:
        files, splits = pc.dictionary_encode(batch.column(0)), batch.column(1).to_numpy()
        codes = files.indices.to_numpy()
        edges = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (splits[1:] != splits[:-1]), True]) if batch.num_rows else []
        for start, end in zip(edges[:-1], edges[1:]):
            part = batch.slice(start, end - start)
            key = part.column(0)[0].as_py(), part.column(1)[0].as_py()
            if key != at:
                at, line, opened, begun = key, 0, 0, np.zeros(2, np.int64)
            text = part.column(2)
            quotes = pc.count_substring(text, '"').to_numpy() % 2
            inside = (opened + np.cumsum(quotes) - quotes) % 2
            filled = pc.greater(pc.binary_length(pc.utf8_rtrim(text, characters="\r")), 0).to_numpy(zero_copy_only=False)
            rows = [begun[k] + np.cumsum((inside == k) & filled) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(line + np.arange(1, len(text) + 1)), pa.array(inside, pa.int32()),
                 pa.array(quotes, pa.int32()), *map(pa.array, rows), text],
                names=["file", "split", "line", "inside", "quotes", "rows", "rows_if_inside", "text"])
            line, opened, begun = line + len(text), (opened + int(quotes.sum())) % 2, np.array([r[-1] for r in rows])


def csv_rows(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``row_no`` and the named columns as text, for every row of the CSV files in ``path``.

    ``row_no`` counts from 1 over all files. Columns are matched by the header, in any order; a
    file without one of them, or with another header than the rest, is an error. An empty
    field is null without quotes and empty text with them."""
    folder = storage.job_folder(spark, "csv")
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("text"))
     .mapInArrow(_counted, LINE_SCHEMA).write.option("compression", "zstd").parquet(folder))
    lines = spark.read.schema(LINE_SCHEMA).parquet(folder)

    # One row for each split, so all of them together are few, and every task gets a copy.
    splits = lines.groupBy("file", "split").agg(
        F.max("rows").alias("n"), F.max("rows_if_inside").alias("n_if_inside"), (F.sum("quotes") % 2).alias("odd"))
    earlier = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (splits.withColumn("open", F.coalesce(F.sum("odd").over(in_file), F.lit(0)) % 2)
              .withColumn("n", F.when(F.col("open") == 0, F.col("n")).otherwise(F.col("n_if_inside")))
              .select("file", "split", "open", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                      F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before_in_file"),
                      F.dense_rank().over(Window.orderBy("file")).alias("headers")))
    begun = F.when(F.col("open") == 0, F.col("rows")).otherwise(F.col("rows_if_inside"))
    placed = (lines.join(F.broadcast(splits), ["file", "split"])
              .select("file", "split", "line", "quotes", "text", ((F.col("inside") + F.col("open")) % 2).alias("inside"),
                      (F.col("before") + begun - F.col("headers")).alias("row_no"),
                      (F.col("before_in_file") + begun == 1).alias("header")))

    alone = (F.col("inside") == 0) & (F.col("quotes") == 0)
    whole = placed.where(alone & (F.rtrim("text", F.lit("\r")) != "")).select("row_no", "header", "file", "text")
    joined = (placed.where(~alone).groupBy("file", "row_no", "header")
              .agg(F.array_sort(F.collect_list(F.struct("split", "line", "text"))).alias("lines"))
              .select("row_no", "header", "file", F.array_join("lines.text", "\n").alias("text")))
    rows = whole.unionByName(joined).withColumn("text", F.regexp_replace("text", "\r$", ""))

    headers = [r[0] for r in rows.where("header").select(F.regexp_replace("text", "^\ufeff", "")).distinct().limit(2).collect()]
    if not headers:
        return spark.createDataFrame([], ", ".join(["row_no long", *(f"`{c}` string" for c in columns)]))
    if len(headers) > 1:
        raise ValueError(f"CSV files with different headers: {headers}")
    names = spark.range(1).select(F.from_csv(F.lit(headers[0]), ", ".join(
        f"c{i} string" for i in range(headers[0].count(",") + 1)), ROW_OPTIONS).alias("h")).first()["h"]
    names = [name for name in names if name is not None]
    if missing := set(columns) - set(names):
        raise ValueError(f"CSV files without the columns {sorted(missing)}")
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    # Fields that equal this value would be read as null; no text written before can hold it.
    options = ROW_OPTIONS | {"nullValue": uuid.uuid4().hex}
    parsed = rows.where("not header").select("row_no", F.from_csv("text", schema, options).alias("r"))
    return parsed.select("row_no", *(F.col(f"r.c{names.index(c)}").alias(c) for c in columns))
