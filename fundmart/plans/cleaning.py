"""Cleaning the three dirty feeds, with an audit and a quarantine.

Each feed is turned into one *tagged* frame: every raw row with its parsed
values, its cleaned values and ``reason``, the first rule it failed (null
when kept). The clean feed, the rejects and the audit counts are all views
of that one frame, so they can never disagree, and raw rows always equal
clean rows plus rejects. Rules run in each feed's own order:

* NAV de-duplicates before validating prices, so an invalid first row of a
  fund and date beats a valid later one and is then filled.
* Transactions and performance validate first, so a rejected row never
  blocks a later valid row with the same key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import (
    is_missing_token,
    is_numeric_text,
    nan_to_null,
    parse_mixed_date,
    round_half_even,
    standardize,
    to_number,
)
from fundmart.operators import fill_gaps
from fundmart.schemas import (
    EXPENSE_RATIO_BOUNDS,
    KYC_STATUSES,
    MISSING_TOKENS,
    NAV_SCALE,
    RETURN_BOUNDS,
    TRANSACTION_TYPES,
    WHITESPACE,
)

RETURN_COLUMNS = ("returns_1y_pct", "returns_3y_pct", "returns_5y_pct")


@dataclass(frozen=True)
class CleanedFeed:
    """A tagged feed and the three views of it.

    ``tagged`` holds every raw row with ``line_no``, ``reason`` and the
    cleaned columns. ``columns`` are the clean feed's output columns;
    ``lineage`` are extra raw columns carried for later jobs."""

    dataset: str
    tagged: DataFrame
    columns: tuple[str, ...]
    lineage: tuple[str, ...]
    metrics: tuple[tuple[str, Column], ...]
    #: Whether ``tagged`` is read from a stored copy, so that using it often costs little.
    stored: bool = False

    def clean(self, with_lineage: bool = False) -> DataFrame:
        cols = list(self.columns) + (list(self.lineage) if with_lineage else [])
        return self.tagged.where(F.col("reason").isNull()).select(*cols)

    def rejects(self) -> DataFrame:
        return (self.tagged.where(F.col("reason").isNotNull())
                .select(F.lit(self.dataset).alias("dataset"), "line_no", "reason"))

    def audit(self) -> DataFrame:
        """One row per metric: (dataset, metric, value), from one aggregate."""
        names = [m for m, _ in self.metrics]
        wide = self.tagged.agg(*[c.cast("long").alias(m) for m, c in self.metrics])
        return (wide.unpivot([], names, "metric", "value")
                .select(F.lit(self.dataset).alias("dataset"), "metric", "value"))

    def with_tagged(self, tagged: DataFrame, stored: bool = False) -> "CleanedFeed":
        """The same feed over another copy of the tagged frame, such as one
        stored and read back to cut a long lineage."""
        return replace(self, tagged=tagged, stored=stored)


def _reason_count(name: str) -> Column:
    return F.count_if(F.col("reason") == name)


def tag_nav(raw: DataFrame) -> CleanedFeed:
    """NAV: bad date, then first per fund and date, then fill invalid prices.

    Steps: (1) drop rows with a bad date; (2) per fund and parsed date keep
    the smallest ``line_no``, even if its price is invalid; (3) a null, NaN
    or non-positive price becomes missing; (4) a missing price takes the
    fund's nearest earlier valid price, else its nearest later one; (5) round
    to 4 places, halves to even; (6) drop rows still missing.

    One hash exchange on ``amfi_code`` serves both the de-duplication window
    and the fill windows, and their sorts coincide. A fund has at most a few
    rows per day, so no task holds more than one fund's daily series."""
    df = raw.repartition("amfi_code").withColumn("parsed_date", parse_mixed_date("nav_date"))
    bad_date = F.col("parsed_date").isNull()
    dup_w = Window.partitionBy("amfi_code", "parsed_date").orderBy("line_no")
    df = df.withColumn("__first", F.row_number().over(dup_w) == 1)
    kept = ~bad_date & F.col("__first")
    price = nan_to_null("nav")
    df = df.withColumns({
        "__valid": F.when(kept & (price > 0), price),
        "__invalid": kept & price.isNotNull() & (price <= 0),
    })
    filled = fill_gaps("__valid", ["amfi_code"], ["parsed_date", "line_no"])
    df = df.withColumn("clean_nav", F.when(kept, round_half_even(filled, NAV_SCALE)))
    reason = (F.when(bad_date, "bad_date")
              .when(~F.col("__first"), "duplicate")
              .when(F.col("clean_nav").isNull(), "unfillable"))
    tagged = df.select(
        "line_no", "amfi_code", "scheme_name",
        F.col("parsed_date").alias("nav_date"),
        F.col("clean_nav").alias("nav"),
        F.col("__invalid").alias("invalid_nav"),
        reason.alias("reason"),
    )
    metrics = (
        ("raw_rows", F.count(F.lit(1))),
        ("bad_dates", _reason_count("bad_date")),
        ("duplicates", _reason_count("duplicate")),
        ("invalid_nav", F.count_if("invalid_nav")),
        ("unfillable", _reason_count("unfillable")),
        ("clean_rows", F.count_if(F.col("reason").isNull())),
    )
    return CleanedFeed("nav_history", tagged,
                       ("amfi_code", "scheme_name", "nav_date", "nav"), ("line_no",), metrics)


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Row-level transaction rules, with no shuffle: adds the canonical
    ``__type`` and ``__kyc``, the parsed ``__date``, the first failed rule
    ``__early`` (null when the row passes) and ``__survives``."""
    df = raw.withColumns({
        "__type": standardize("transaction_type", TRANSACTION_TYPES),
        "__kyc": standardize("kyc_status", KYC_STATUSES),
        "__date": parse_mixed_date("transaction_date"),
        "__amount": nan_to_null("amount"),
    })
    early = (F.when(F.col("__type").isNull(), "unmapped_type")
             .when(F.col("__kyc").isNull(), "unmapped_kyc")
             .when(F.col("__date").isNull(), "bad_date")
             .when(F.col("__amount").isNull(), "missing_amount")
             .when(F.col("__amount") <= 0, "invalid_amount"))
    return df.withColumn("__early", early).withColumn("__survives", F.col("__early").isNull())


def tag_transactions(raw: DataFrame) -> CleanedFeed:
    """Transactions: type, KYC, date and amount rules, then first per id.

    Rules, each on rows that passed the earlier ones: unmapped type, unmapped
    KYC, bad date, missing amount (null or NaN), amount at most 0. Among the
    survivors the smallest ``line_no`` per ``transaction_id`` is kept. The
    row-level rules need no shuffle of their own: rows are hash-partitioned
    by id once, the rules run in parallel after that exchange, and the id
    window reuses it."""
    df = validate_transactions(raw.repartition("transaction_id"))
    dup_w = Window.partitionBy("transaction_id", "__survives").orderBy("line_no")
    reason = F.coalesce(F.col("__early"), F.when(F.row_number().over(dup_w) > 1, F.lit("duplicate")))
    tagged = df.select(
        "line_no", "transaction_id", "investor_id", "amfi_code",
        F.col("__type").alias("transaction_type"),
        "amount",
        F.col("__date").alias("transaction_date"),
        F.col("__kyc").alias("kyc_status"),
        "state", "received_at",
        reason.alias("reason"),
    )
    metrics = (
        ("raw_rows", F.count(F.lit(1))),
        ("unmapped_type", _reason_count("unmapped_type")),
        ("unmapped_kyc", _reason_count("unmapped_kyc")),
        ("bad_dates", _reason_count("bad_date")),
        ("missing_amount", _reason_count("missing_amount")),
        ("invalid_amount", _reason_count("invalid_amount")),
        ("duplicates", _reason_count("duplicate")),
        ("clean_rows", F.count_if(F.col("reason").isNull())),
    )
    return CleanedFeed(
        "investor_transactions", tagged,
        ("transaction_id", "investor_id", "amfi_code", "transaction_type", "amount",
         "transaction_date", "kyc_status", "state"),
        ("line_no", "received_at"), metrics)


def tag_performance(raw: DataFrame) -> CleanedFeed:
    """Performance: coerce returns, flag, parse dates, then first per fund
    and month.

    A row with any return missing or non-numeric is dropped. Flags are set
    on the survivors and never change values or drop rows: a return below
    -80 or above 150, an expense ratio below 0.1 or above 2.5 (null or NaN
    gives false). Then rows with a bad date go, and the smallest ``line_no``
    per fund and period is kept. Flags are counted before the date and
    duplicate rules, as the audit reports them."""
    returns = {c: to_number(c) for c in RETURN_COLUMNS}
    df = raw.repartition("amfi_code").withColumns({f"__{c}": v for c, v in returns.items()})
    bad_returns = F.lit(False)
    for c in RETURN_COLUMNS:
        bad_returns = bad_returns | F.col(f"__{c}").isNull()
    lo, hi = RETURN_BOUNDS
    anomaly = F.lit(False)
    for c in RETURN_COLUMNS:
        anomaly = anomaly | (F.col(f"__{c}") < lo) | (F.col(f"__{c}") > hi)
    elo, ehi = EXPENSE_RATIO_BOUNDS
    expense = nan_to_null("expense_ratio_pct")
    df = df.withColumns({
        "__bad_returns": bad_returns,
        "__date": parse_mixed_date("period_end_date"),
        "__expense": expense,
        "is_return_anomaly": F.coalesce(anomaly, F.lit(False)),
        "is_expense_ratio_out_of_range": F.coalesce((expense < elo) | (expense > ehi), F.lit(False)),
    })
    df = df.withColumn("__survives", ~F.col("__bad_returns") & F.col("__date").isNotNull())
    dup_w = Window.partitionBy("amfi_code", "__date", "__survives").orderBy("line_no")
    reason = (F.when(F.col("__bad_returns"), "bad_returns")
              .when(F.col("__date").isNull(), "bad_date")
              .when(F.row_number().over(dup_w) > 1, "duplicate"))
    tagged = df.select(
        "line_no", "amfi_code",
        F.col("__date").alias("period_end_date"),
        *[F.col(f"__{c}").alias(c) for c in RETURN_COLUMNS],
        F.col("__expense").alias("expense_ratio_pct"),
        "aum_cr", "is_return_anomaly", "is_expense_ratio_out_of_range",
        *[(~is_missing_token(c) & ~is_numeric_text(c)).alias(f"non_numeric_{c}")
          for c in RETURN_COLUMNS],
        reason.alias("reason"),
    )
    passed = F.col("reason").isNull() | (F.col("reason") != "bad_returns")
    metrics = (
        ("raw_rows", F.count(F.lit(1))),
        *[(f"non_numeric_{c}", F.count_if(f"non_numeric_{c}")) for c in RETURN_COLUMNS],
        ("dropped_for_returns", _reason_count("bad_returns")),
        ("return_anomalies", F.count_if(passed & F.col("is_return_anomaly"))),
        ("expense_ratio_flags", F.count_if(passed & F.col("is_expense_ratio_out_of_range"))),
        ("bad_dates", _reason_count("bad_date")),
        ("duplicates", _reason_count("duplicate")),
        ("clean_rows", F.count_if(F.col("reason").isNull())),
    )
    return CleanedFeed(
        "scheme_performance", tagged,
        ("amfi_code", "period_end_date", *RETURN_COLUMNS, "expense_ratio_pct", "aum_cr",
         "is_return_anomaly", "is_expense_ratio_out_of_range"),
        ("line_no",), metrics)


def clean_feeds(feeds: dict[str, DataFrame]) -> dict[str, CleanedFeed]:
    """Tag the three dirty feeds."""
    return {
        "nav_history": tag_nav(feeds["nav_history"]),
        "investor_transactions": tag_transactions(feeds["investor_transactions"]),
        "scheme_performance": tag_performance(feeds["scheme_performance"]),
    }


def audit_log(cleaned: dict[str, CleanedFeed]) -> DataFrame:
    """Every rule's row counts for the three feeds as one table."""
    parts = [c.audit() for c in cleaned.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejects(cleaned: dict[str, CleanedFeed]) -> DataFrame:
    """Every removed raw row with the first rule it failed."""
    parts = [c.rejects() for c in cleaned.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- rule inspection -------------------------------------------------------

DATE_COLUMNS = (
    ("nav_history", "nav_date"),
    ("investor_transactions", "transaction_date"),
    ("scheme_performance", "period_end_date"),
)


def parse_dates_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct raw date text over the three feeds' date columns,
    with its parsed date and the number of rows holding it.

    Texts are counted first (partial aggregation shrinks each task's rows to
    its distinct texts before the shuffle), and only the distinct texts are
    parsed."""
    texts = None
    for name, col in DATE_COLUMNS:
        part = feeds[name].select(F.col(col).alias("raw_text"))
        texts = part if texts is None else texts.unionByName(part)
    counted = texts.groupBy("raw_text").agg(F.count(F.lit(1)).alias("num_rows"))
    return counted.select("raw_text", parse_mixed_date("raw_text").alias("parsed_date"), "num_rows")


def standardize_report(transactions: DataFrame) -> DataFrame:
    """Every raw spelling of transaction type and KYC status with its mapping."""
    parts = []
    for col, mapping in (("transaction_type", TRANSACTION_TYPES), ("kyc_status", KYC_STATUSES)):
        counted = (transactions.groupBy(F.col(col).alias("raw_text"))
                   .agg(F.count(F.lit(1)).alias("num_rows")))
        parts.append(counted.select(
            F.lit(col).alias("column_name"), "raw_text",
            standardize("raw_text", mapping).alias("canonical"), "num_rows"))
    return parts[0].unionByName(parts[1])


def coerce_returns_report(performance: DataFrame) -> DataFrame:
    """Per return column: how many values are numeric, missing or non-numeric."""
    aggs = []
    for c in RETURN_COLUMNS:
        missing = is_missing_token(c)
        numeric = ~missing & is_numeric_text(c)
        aggs += [F.count_if(numeric).alias(f"{c}__n"), F.count_if(missing).alias(f"{c}__m"),
                 F.count_if(~missing & ~numeric).alias(f"{c}__x")]
    wide = performance.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__n").alias("numeric_values"),
                              F.col(f"{c}__m").alias("missing_values"),
                              F.col(f"{c}__x").alias("non_numeric_values"))
                     for c in RETURN_COLUMNS])
    return wide.select(F.inline(rows))


def first_line_per_transaction(transactions: DataFrame) -> DataFrame:
    """The smallest ``line_no`` of each transaction id, every column as given.

    Rows are dealt by id first. Otherwise Spark would also sort them before the shuffle, in tasks
    as large as the files' splits, to drop the few repeats there."""
    w = Window.partitionBy("transaction_id").orderBy("line_no")
    return (transactions.repartition("transaction_id").withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


# --- the same reports as DuckDB statements over the raw feeds as views ------------
#
# Independent statements of what the rule reports return, used to test them.
# The white-space set is spliced in as literal characters. Only all-ASCII
# stripped text is looked up, because DuckDB lower-cases with simple case
# mappings (dotted capital I becomes a plain i), whereas the rules compare
# full lower-case forms.

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_lookup(expr: str, mapping: dict[str, str]) -> str:
    arms = " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in sorted(mapping.items()))
    return f"CASE lower({expr}) {arms} END"


_STRIPPED = "trim({col}, " + _sql_text(WHITESPACE) + ")"

STANDARDIZE_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{col}' AS column_name, {col} AS raw_text,
           CASE WHEN regexp_full_match({_STRIPPED.format(col=col)}, '[\\x00-\\x7F]*')
                THEN {_sql_lookup(_STRIPPED.format(col=col), mapping)} END AS canonical,
           count(*) AS num_rows
    FROM investor_transactions GROUP BY {col}"""
    for col, mapping in (("transaction_type", TRANSACTION_TYPES), ("kyc_status", KYC_STATUSES)))

_MISSING_LIST = ", ".join(_sql_text(t) for t in MISSING_TOKENS)

COERCE_NUMERIC_RETURNS_SQL = " UNION ALL ".join(
    f"""SELECT '{col}' AS column_name,
           count(*) FILTER (WHERE NOT ({col} IS NULL OR {col} IN ({_MISSING_LIST}))
               AND regexp_full_match({_STRIPPED.format(col=col)},
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS numeric_values,
           count(*) FILTER (WHERE {col} IS NULL OR {col} IN ({_MISSING_LIST})) AS missing_values,
           count(*) FILTER (WHERE NOT ({col} IS NULL OR {col} IN ({_MISSING_LIST}))
               AND NOT regexp_full_match({_STRIPPED.format(col=col)},
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS non_numeric_values
    FROM scheme_performance"""
    for col in RETURN_COLUMNS)

FIRST_LINE_PER_TRANSACTION_SQL = """
SELECT line_no, transaction_id, investor_id, amfi_code, transaction_type, amount,
       transaction_date, kyc_status, state, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) AS rn
      FROM investor_transactions)
WHERE rn = 1
"""

_DATE_TEXT = _STRIPPED.format(col="raw_text")

PARSE_MIXED_DATES_SQL = f"""
WITH texts AS (
    SELECT nav_date AS raw_text FROM nav_history
    UNION ALL SELECT transaction_date FROM investor_transactions
    UNION ALL SELECT period_end_date FROM scheme_performance
), counted AS (
    SELECT raw_text, count(*) AS num_rows FROM texts GROUP BY raw_text
), parts AS (
    SELECT raw_text, num_rows,
           CASE WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                THEN [split_part({_DATE_TEXT}, '-', 1), split_part({_DATE_TEXT}, '-', 2),
                      split_part({_DATE_TEXT}, '-', 3)]
                WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                THEN [split_part({_DATE_TEXT}, '-', 3), split_part({_DATE_TEXT}, '-', 2),
                      split_part({_DATE_TEXT}, '-', 1)]
                WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN [split_part({_DATE_TEXT}, '/', 3), split_part({_DATE_TEXT}, '/', 2),
                      split_part({_DATE_TEXT}, '/', 1)]
           END AS ymd
    FROM counted
)
SELECT raw_text,
       CASE WHEN ymd IS NOT NULL
            THEN try_strptime(lpad(ymd[1], 4, '0') || '-' || lpad(ymd[2], 2, '0') || '-'
                              || lpad(ymd[3], 2, '0'), '%Y-%m-%d')::DATE END AS parsed_date,
       num_rows
FROM parts
"""
