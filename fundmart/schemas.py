"""Declared schemas of the raw feeds, the clean feeds and the star tables,
plus the rule constants that the cleaning jobs apply."""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("fund_master", "nav_history", "investor_transactions", "scheme_performance")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "fund_master": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("fund_house", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("launch_date", T.StringType()),
    ]),
    "nav_history": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("nav_date", T.StringType()),
        T.StructField("nav", T.DoubleType()),
    ]),
    "investor_transactions": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("investor_id", T.StringType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "scheme_performance": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("period_end_date", T.StringType()),
        T.StructField("returns_1y_pct", T.StringType()),
        T.StructField("returns_3y_pct", T.StringType()),
        T.StructField("returns_5y_pct", T.StringType()),
        T.StructField("expense_ratio_pct", T.DoubleType()),
        T.StructField("aum_cr", T.DoubleType()),
    ]),
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "nav_history": T.StructType([
        T.StructField("amfi_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("nav_date", T.DateType()),
        T.StructField("nav", T.DoubleType()),
    ]),
    "investor_transactions": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("investor_id", T.StringType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "scheme_performance": T.StructType([
        T.StructField("amfi_code", T.LongType()),
        T.StructField("period_end_date", T.DateType()),
        T.StructField("returns_1y_pct", T.DoubleType()),
        T.StructField("returns_3y_pct", T.DoubleType()),
        T.StructField("returns_5y_pct", T.DoubleType()),
        T.StructField("expense_ratio_pct", T.DoubleType()),
        T.StructField("aum_cr", T.DoubleType()),
        T.StructField("is_return_anomaly", T.BooleanType()),
        T.StructField("is_expense_ratio_out_of_range", T.BooleanType()),
    ]),
}

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_fund": T.StructType([
        T.StructField("fund_key", T.LongType()),
        T.StructField("amfi_code", T.LongType()),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("fund_house", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("launch_date", T.StringType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("is_month_end", T.IntegerType()),
    ]),
    "fact_nav": T.StructType([
        T.StructField("nav_key", T.LongType()),
        T.StructField("fund_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("nav", T.DoubleType()),
    ]),
    "fact_transactions": T.StructType([
        T.StructField("transaction_key", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("investor_id", T.StringType()),
        T.StructField("fund_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("state", T.StringType()),
    ]),
    "fact_performance": T.StructType([
        T.StructField("performance_key", T.LongType()),
        T.StructField("fund_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("returns_1y_pct", T.DoubleType()),
        T.StructField("returns_3y_pct", T.DoubleType()),
        T.StructField("returns_5y_pct", T.DoubleType()),
        T.StructField("expense_ratio_pct", T.DoubleType()),
        T.StructField("is_return_anomaly", T.IntegerType()),
        T.StructField("is_expense_ratio_out_of_range", T.IntegerType()),
    ]),
    "fact_aum": T.StructType([
        T.StructField("aum_key", T.LongType()),
        T.StructField("fund_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("aum_cr", T.DoubleType()),
    ]),
}

STAR_TABLES = tuple(STAR_SCHEMAS)

# What a star column holds in rows delivered without it; any other column is null then.
STAR_DEFAULTS = {"is_return_anomaly": 0, "is_expense_ratio_out_of_range": 0}

# Canonical transaction types, keyed by the stripped, lower-cased spelling.
TRANSACTION_TYPES = {
    "sip": "SIP",
    "s.i.p.": "SIP",
    "lumpsum": "Lumpsum",
    "lump sum": "Lumpsum",
    "redemption": "Redemption",
    "redeem": "Redemption",
}

# Canonical KYC statuses, keyed by the stripped, lower-cased spelling.
KYC_STATUSES = {
    "verified": "Verified",
    "kyc verified": "Verified",
    "pending": "Pending",
    "rejected": "Rejected",
}

PURCHASE_TYPES = ("SIP", "Lumpsum")
REDEMPTION_TYPE = "Redemption"

# Text that a spreadsheet-style CSV reader treats as a missing value; matched
# exactly, without trimming and with case as written.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters stripped from the ends of free text: every character that
# Python's str.isspace() accepts (ASCII controls tab..CR, the file, group,
# record and unit separators, space, NEL, no-break space, ogham space, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Bounds of the quality flags on performance rows; the bounds themselves pass.
RETURN_BOUNDS = (-80.0, 150.0)
EXPENSE_RATIO_BOUNDS = (0.1, 2.5)

# Fixed precision of the feeds' measures, in decimal places.
AMOUNT_SCALE = 2
NAV_SCALE = 4
AUM_SCALE = 2
RETURN_SCALE = 6
