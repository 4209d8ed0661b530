"""Temperature mixing: repeat documents so that sources reach target weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources
equal) and 1 (shares as they are), then normalised. The exponent is bisected to the one
that meets a target entropy of the weights or, by default, a limit on how often a source
repeats. The largest source is read once and the others as often as their weight asks for,
so no document is lost.

The weights are realised in blocks: every source is dealt evenly over the same blocks, and
in each block it gets a token budget by its weight, filled with whole passes over its
documents and part of one more, in an order that a hash permutes anew for each pass. So
each block has the target weights, and no task holds a whole source.

A null source is a source of its own. Null and empty texts count one token. Rows that
repeat an id are separate documents. An empty table gives an empty result. Columns that have
one of the names added are replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fundmart import storage

#: Each pass over the source table halves the exponent's interval this often.
HALVINGS = 6
PASSES = 4


def count_tokens(text: Column) -> Column:
    """Words parted by ASCII white space, at least 1."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def _weighted(sources: DataFrame, exponent: Column) -> tuple[Column, Column]:
    """Sum of powers, and entropy of the normalised weights, as aggregates."""
    power = F.pow("share", exponent)
    total = F.sum(power)
    return total, F.ln(total) - F.sum(power * exponent * F.ln("share")) / total


def find_exponent(sources: DataFrame, *, max_repeats: float, target_entropy: float | None) -> float:
    """The largest exponent that meets the entropy, or the smallest within the repeat limit.

    ``sources`` has a column ``share``. Both measures change steadily with the exponent, so
    several halvings can be tried in one aggregation, whatever the number of sources."""
    low, high, steps = 0.0, 1.0, 1 << HALVINGS
    for _ in range(PASSES):
        exponent = F.lit(low) + F.col("step") * ((high - low) / steps)
        _, entropy = _weighted(sources, exponent)
        repeats = F.pow(F.max("share") / F.min("share"), 1 - exponent)
        meets_low_side = entropy >= target_entropy if target_entropy is not None else repeats > max_repeats
        tried = (sources.select("share", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step"))
                 .groupBy("step").agg(meets_low_side.alias("below")))
        step = tried.where("below").agg(F.max("step")).first()[0]
        if step is None:
            return low
        if step == steps:
            return high
        low, high = low + step * (high - low) / steps, low + (step + 1) * (high - low) / steps
    return low if target_entropy is not None else high


def mix_sources(docs: DataFrame, *, max_repeats: float = 2.0, target_entropy: float | None = None,
                block_tokens: int = 250_000, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed documents with all their columns and ``mix_weight, mix_tokens, mix_block,
    mix_pass, mix_order``.

    ``mix_order`` sorts a block. ``max_repeats`` limits how often the rarest source is read;
    ``target_entropy`` (in nats) replaces that limit."""
    spark = docs.sparkSession
    source = F.col(source_col)
    docs = docs.drop("mix_weight")
    counted = docs.withColumn("mix_tokens", count_tokens(F.col(text_col)))
    folder = storage.job_folder(spark, "mixing")
    counted.groupBy(source.alias("mix_source")).agg(F.sum("mix_tokens").alias("tokens")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    sources = sources.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))
    exponent = find_exponent(sources, max_repeats=max_repeats, target_entropy=target_entropy)
    power = F.pow("share", F.lit(exponent))
    sums = sources.agg(F.sum(power).alias("powers"), F.min(power / F.col("share")).alias("least")).first()
    targets = sources.select(
        F.col("mix_source").alias("__source"), (power / F.lit(sums["powers"] or 1.0)).alias("mix_weight"),
        (power / F.col("share") / F.lit(sums["least"] or 1.0)).alias("__repeats"))

    blocks = max(1, round(total / block_tokens))
    row_key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    dealt = (counted.join(targets, source.eqNullSafe(F.col("__source")))
             .withColumn("mix_block", F.pmod(row_key, F.lit(blocks)).cast("int"))
             .withColumn("__order", F.xxhash64(F.lit(seed + 1), row_key)))
    # Whole passes take every document; the last one stops at the block's budget.
    same = Window.partitionBy("__source", "mix_block")
    before = same.orderBy("__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = (F.col("__repeats") - F.floor("__repeats")) * F.sum("mix_tokens").over(same)
    in_last = F.sum("mix_tokens").over(before) - F.col("mix_tokens") / 2 <= budget
    passes = F.floor("__repeats") + F.when(in_last & (budget > 0), 1).otherwise(0)
    return (dealt.withColumn("__passes", passes.cast("int"))
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.col("__passes"))))
            .withColumn("mix_order", F.xxhash64("__order", "mix_pass"))
            .drop("__source", "__repeats", "__order", "__passes"))
