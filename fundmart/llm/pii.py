"""Find and remove personal data, including words that give it away.

Patterns find the protected entities: e-mail and IP addresses, payment cards and phone
numbers. Other words can reveal an entity too, as a rare name beside an address does. How
strongly is estimated from the whole corpus: the disclosure of entity ``c`` by term ``t`` is
their pointwise mutual information divided by the information of ``c``, so 1 means that
whoever reads ``t`` can infer ``c``. Terms above a threshold are removed from all documents,
as they give the entity away where it is not mentioned too.

Everything is counted in different texts, and near-copies that share an entity count once, so
copies of one document prove nothing. A term is
any word or number, and in scripts without spaces also any two neighbouring characters. An
entity that every text mentions is no secret, and nothing discloses it. Null and empty texts have no spans. Rows with a null or repeated id
each get their own result. Everything runs as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fundmart import storage
from fundmart.llm.exact_dedup import filter_before_shuffle

#: Possessive forms of the patterns match the same spans without backtracking.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = r"[\u0E01-\u0EFF\u1000-\u109F\u1780-\u17D3\u3005-\u3007\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
PAIR = f"(?=({UNSPACED}{{2}}))"
KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
#: Positions are summed up in runs of so many matches, to keep copying short.
RUN = 256
#: Hashes by which near-copies are found.
MARKS = 8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_card(value: Column) -> Column:
    doubled = lambda x: F.when(x > 4, 2 * x - 9).otherwise(2 * x)
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda x, i: F.when(
        i % 2 == 1, doubled(x.try_cast("int"))).otherwise(x.try_cast("int")))
    total = F.aggregate(digits, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))
    return F.length(_digits(value)).between(14, 19) & (total % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def located(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern as structs of start, end and value, in code points."""
    pattern = F.lit(pattern)
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    sizes = F.zip_with(gaps, values, lambda gap, value: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(value).alias("size"), value.alias("value")))
    span = "struct<start:int,end:int,value:string>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        found = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + x["size"]).alias("at"), F.concat(state["found"], F.array(found.cast(span))).alias("found"))

    def shifted(state: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")).cast(span))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))
    matches = F.filter(sizes, lambda x: x["value"].isNotNull())
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")), lambda k: F.aggregate(
        F.slice(matches, k * RUN + 1, RUN), none, step))
    return F.when(F.size(values) > 0, F.aggregate(runs, none, shifted)["found"]).otherwise(
        F.array().cast(f"array<{span}>"))


def base_spans(text: Column) -> Column:
    """Spans of the four patterned kinds, sorted by start and then kind."""
    def of(kind: str, hint: Column, pattern: str, valid) -> Column:
        rank = KINDS.index(kind)
        spans = F.transform(F.filter(located(text, pattern), lambda s: valid(s["value"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
        return F.when(hint, spans).otherwise(F.array().cast(SPANS))

    has_digits = text.rlike(r"[0-9]{2}|[0-9][\x20.-][0-9]")
    return F.array_sort(F.concat(
        of("email", text.contains("@"), EMAIL, lambda v: F.lit(True)),
        of("ip", has_digits & text.rlike(r"[0-9]\.[0-9]"), IP, _is_ip),
        of("card", has_digits & text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), CARD, _is_card),
        of("phone", text.contains("+"), PHONE, _is_phone)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def terms_of(text: Column) -> Column:
    """The different terms of a text."""
    pairs = F.when(text.rlike(UNSPACED), F.regexp_extract_all(text, F.lit(PAIR), F.lit(1))).otherwise(F.array().cast("array<string>"))
    return F.array_remove(F.array_distinct(F.concat(F.split(text, BETWEEN_WORDS), pairs)), "")


def term_spans(text: Column, terms: Column) -> Column:
    """Where a text has one of its ``terms``; overlapping pairs of characters make one span."""
    pairs = F.filter(terms, lambda term: term.rlike(f"^{UNSPACED}{{2}}$"))
    pattern = F.concat(
        F.lit(r"(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"),
        F.when(F.size(pairs) > 0, F.concat(F.lit("|(?:(?="), F.array_join(pairs, "|"), F.lit(").)+."))).otherwise(""))
    return F.transform(located(text, pattern), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def near_copy_marks(text: Column) -> Column:
    """Hashes that near-copies share: texts whose runs of five words are 80 percent the same have
    one in common with a chance above 99.9 percent, and unlike texts hardly ever."""
    def hashed_runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 5)))

    def marks(runs: Column) -> Column:
        # The run nearest to a fixed point is the same in two texts as often as they have runs in common.
        nearest = [F.array_min(F.transform(runs, lambda x: x.bitwiseXOR(F.xxhash64(F.lit(k))))) for k in range(2 * MARKS)]
        return F.array(*(F.xxhash64(F.lit(k), *nearest[2 * k:2 * k + 2]) for k in range(MARKS)))

    # As variables of a lambda, words and runs are found once and not again for each run.
    words = F.array(F.split(F.lower(text), BETWEEN_WORDS))
    return F.transform(F.transform(words, hashed_runs), marks)[0]


def disclosing_terms(docs: DataFrame, mentions: DataFrame, *, threshold: float, least_texts: int) -> DataFrame:
    """``term, disclosure`` of terms that reveal an entity.

    ``docs`` has ``text_id`` and ``text``; ``mentions`` has ``entity`` and the ``text_id`` of texts
    that hold it. Both can repeat.

    Entities that stand in exactly the same texts are revealed by the same terms, and terms that
    stand in the same texts reveal the same entities. Both are therefore paired as groups, so a list
    of many addresses doesn't pair each of them with each of its words."""
    spark = docs.sparkSession
    folder = storage.job_folder(spark, "disclosure")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    same_texts = F.bit_xor(F.xxhash64("text_id"))
    docs = docs.select("text_id", "text")
    n_texts = docs.select("text_id").distinct().count()
    mentions = stored(mentions.select("text_id", "entity").distinct(), "mentions")
    entities = (mentions.groupBy("entity").agg(F.count("*").alias("n_all"), same_texts.alias("group"))
                .where(F.col("n_all").between(least_texts, n_texts - 1)))
    grouped = stored(mentions.join(entities, "entity").select("text_id", "group", "n_all").distinct(), "grouped").where("n_all > 0")

    # Of an entity's texts that are near-copies of each other, one is evidence and the rest are copies.
    with filter_before_shuffle(spark, grouped.count()):
        marks = stored(docs.join(grouped.select("text_id").distinct(), "text_id").select(
            "text_id", near_copy_marks(F.col("text")).alias("marks")).dropDuplicates(["text_id"]), "marks")
    marked = stored(grouped.join(marks, "text_id").select("group", "text_id", F.explode("marks").alias("mark")), "marked")
    first = marked.groupBy("group", "mark").agg(F.min("text_id").alias("first"))
    copies = (marked.join(first, ["group", "mark"]).where(F.col("text_id") > F.col("first"))
              .select("group", "text_id", F.lit(True).alias("copy")).distinct())
    judged = stored(grouped.join(copies, ["group", "text_id"], "left").select(
        "group", "text_id", F.coalesce("copy", F.lit(False)).alias("copy")), "judged")
    sizes = judged.groupBy("group").agg(F.count_if(~F.col("copy")).alias("n_entity"), F.count_if("copy").alias("n_copies"))
    information = F.ln(F.lit(float(n_texts)) / F.col("n_entity"))
    # Even a term that stands in every text of an entity discloses too little if it is in more than these.
    most = F.col("n_entity") * F.exp((1 - threshold) * information) + F.col("n_copies") + 1e-6
    known = stored(judged.join(sizes.where(F.col("n_entity") >= least_texts).withColumn("most", most), "group"), "known").where("n_entity > 0")
    most_of_all = known.agg(F.max("most")).first()[0]
    if most_of_all is None:
        return spark.createDataFrame([], "term string, disclosure double")

    terms = stored(docs.dropDuplicates(["text_id"]).select("text_id", F.explode(terms_of(F.lower("text"))).alias("term"))
                   .groupBy("term").agg(F.count("*").alias("n_term"), same_texts.alias("term_group"))
                   .where(F.col("n_term").between(least_texts, most_of_all)), "terms").where(F.col("n_term") >= least_texts)
    with filter_before_shuffle(spark, max(known.count(), terms.count())):
        beside = stored(docs.join(known.select("text_id").distinct(), "text_id")
                        .dropDuplicates(["text_id"]).select("text_id", F.explode(terms_of(F.lower("text"))).alias("term"))
                        .join(terms, "term").select("text_id", "term_group", "n_term").distinct(), "beside")
    together, elsewhere = F.col("together"), F.col("n_term") - F.col("n_together")
    disclosure = 1 + F.ln(together / (together + elsewhere)) / information
    revealing = (beside.join(known, "text_id").where(F.col("n_term") <= F.col("most"))
                 .groupBy("group", "term_group", "n_entity", "n_term")
                 .agg(F.count_if(~F.col("copy")).alias("together"), F.count("*").alias("n_together"))
                 .where(together >= least_texts).select("term_group", "n_term", disclosure.alias("disclosure"))
                 .where(F.col("disclosure") >= threshold)
                 .groupBy("term_group", "n_term").agg(F.max("disclosure").alias("disclosure")))
    return terms.join(revealing, ["term_group", "n_term"]).select("term", "disclosure")


def find_personal_data(docs: DataFrame, *, threshold: float = 0.9, least_texts: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, base, spans`` for every row; both are arrays of spans.

    ``row_key`` is a hash of id and text, to join the spans to documents again. A term needs
    ``least_texts`` texts that hold it and the entity and are no near-copies of each other."""
    spark = docs.sparkSession
    folder = storage.job_folder(spark, "pii")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text")).withColumn("text_id", F.xxhash64("text"))

    (rows.select("doc_id", "row_key", "text_id", base_spans(F.col("text")).alias("base"))
     .write.parquet(f"{folder}/base"))
    base = spark.read.parquet(f"{folder}/base")
    mentions = base.where(F.size("base") > 0).select("text_id", F.explode("base").alias("m")).select(
        "text_id", F.xxhash64("m.kind", F.lower("m.value")).alias("entity"))
    (disclosing_terms(rows, mentions, threshold=threshold, least_texts=least_texts)
     .write.parquet(f"{folder}/disclosing"))
    disclosing = spark.read.parquet(f"{folder}/disclosing").where(F.col("disclosure") >= threshold)
    with filter_before_shuffle(spark, disclosing.count()):
        (rows.select("row_key", F.explode(terms_of(F.col("text"))).alias("written"))
         .withColumn("term", F.lower("written")).join(disclosing, "term")
         .groupBy("row_key").agg(F.collect_set("written").alias("terms")).write.parquet(f"{folder}/affected"))
    affected = spark.read.parquet(f"{folder}/affected").where(F.size("terms") > 0)
    with filter_before_shuffle(spark, affected.count()):
        (rows.join(affected, "row_key").select("row_key", term_spans(F.col("text"), F.col("terms")).alias("more"))
         .write.parquet(f"{folder}/more"))
    more = spark.read.parquet(f"{folder}/more").dropDuplicates(["row_key"])
    apart = F.filter(F.coalesce("more", F.array().cast(SPANS)),
                     lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return base.join(more, "row_key", "left").select(
        "doc_id", "row_key", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and disclosing terms removed."""
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS[:-1]), F.lit(""))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        out = F.concat(state["out"], text.substr(state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.when(fresh, out).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda state: F.concat(
        state["out"], text.substr(state["at"] + 1, F.char_length(text))))
