"""Plain pandas versions of the cleaning rules, written row by row from the
rule text, used to check the Spark plans on whole small tables."""

from __future__ import annotations

import math
import re
from datetime import date

import numpy as np
import pandas as pd

SPACES = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
TYPES = {"sip": "SIP", "s.i.p.": "SIP", "lumpsum": "Lumpsum", "lump sum": "Lumpsum",
         "redemption": "Redemption", "redeem": "Redemption"}
KYC = {"verified": "Verified", "kyc verified": "Verified", "pending": "Pending", "rejected": "Rejected"}
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_date(text):
    if text is None:
        return None
    s = text.strip(SPACES)
    for pat, order in ((r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd"),
                       (r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", "dmy"),
                       (r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "dmy")):
        m = re.fullmatch(pat, s)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c, b, a)
            try:
                return date(y, mo, d)
            except ValueError:
                return None
    return None


def standard(text, mapping):
    if text is None:
        return None
    return mapping.get(text.strip(SPACES).lower())


def number(text):
    if text is None or text in MISSING:
        return None
    s = text.strip(SPACES)
    return float(s) if NUMERIC.fullmatch(s) else None


def bad(x):
    return x is None or (isinstance(x, float) and math.isnan(x))


def clean_nav(df: pd.DataFrame):
    rows = df.sort_values("line_no").to_dict("records")
    counts = {"raw_rows": len(rows), "bad_dates": 0, "duplicates": 0, "invalid_nav": 0,
              "unfillable": 0}
    kept, seen = [], set()
    for r in rows:
        d = parse_date(r["nav_date"])
        if d is None:
            counts["bad_dates"] += 1
            continue
        if (r["amfi_code"], d) in seen:
            counts["duplicates"] += 1
            continue
        seen.add((r["amfi_code"], d))
        v = r["nav"]
        if not bad(v) and v <= 0:
            counts["invalid_nav"] += 1
        kept.append({"amfi_code": r["amfi_code"], "scheme_name": r["scheme_name"], "nav_date": d,
                     "nav": None if bad(v) or v <= 0 else v})
    out = []
    by_fund: dict = {}
    for r in kept:
        by_fund.setdefault(r["amfi_code"], []).append(r)
    for fund_rows in by_fund.values():
        fund_rows.sort(key=lambda r: r["nav_date"])
        valid = [r["nav"] for r in fund_rows if r["nav"] is not None]
        last = None
        for r in fund_rows:
            if r["nav"] is not None:
                last = r["nav"]
            v = r["nav"] if r["nav"] is not None else (last if last is not None else
                                                       (valid[0] if valid else None))
            if v is None:
                counts["unfillable"] += 1
                continue
            out.append({**r, "nav": float(np.rint(v * 1e4) / 1e4)})
    counts["clean_rows"] = len(out)
    return pd.DataFrame(out, columns=["amfi_code", "scheme_name", "nav_date", "nav"]), counts


def clean_transactions(df: pd.DataFrame):
    rows = df.sort_values("line_no").to_dict("records")
    counts = dict.fromkeys(["unmapped_type", "unmapped_kyc", "bad_dates", "missing_amount",
                            "invalid_amount", "duplicates"], 0)
    counts["raw_rows"] = len(rows)
    out, seen = [], set()
    for r in rows:
        t, k, d, a = standard(r["transaction_type"], TYPES), standard(r["kyc_status"], KYC), \
            parse_date(r["transaction_date"]), r["amount"]
        if t is None:
            counts["unmapped_type"] += 1
        elif k is None:
            counts["unmapped_kyc"] += 1
        elif d is None:
            counts["bad_dates"] += 1
        elif bad(a):
            counts["missing_amount"] += 1
        elif a <= 0:
            counts["invalid_amount"] += 1
        elif r["transaction_id"] in seen:
            counts["duplicates"] += 1
        else:
            seen.add(r["transaction_id"])
            out.append({"transaction_id": r["transaction_id"], "investor_id": r["investor_id"],
                        "amfi_code": r["amfi_code"], "transaction_type": t, "amount": a,
                        "transaction_date": d, "kyc_status": k, "state": r["state"]})
    counts["clean_rows"] = len(out)
    return pd.DataFrame(out), counts


def clean_performance(df: pd.DataFrame):
    rows = df.sort_values("line_no").to_dict("records")
    cols = ("returns_1y_pct", "returns_3y_pct", "returns_5y_pct")
    counts = {"raw_rows": len(rows), "dropped_for_returns": 0, "return_anomalies": 0,
              "expense_ratio_flags": 0, "bad_dates": 0, "duplicates": 0}
    for c in cols:
        counts[f"non_numeric_{c}"] = sum(
            1 for r in rows if r[c] is not None and r[c] not in MISSING and number(r[c]) is None)
    out, seen = [], set()
    for r in rows:
        rets = [number(r[c]) for c in cols]
        if any(x is None for x in rets):
            counts["dropped_for_returns"] += 1
            continue
        anomaly = any(x < -80 or x > 150 for x in rets)
        e = None if bad(r["expense_ratio_pct"]) else r["expense_ratio_pct"]
        flag = e is not None and (e < 0.1 or e > 2.5)
        counts["return_anomalies"] += anomaly
        counts["expense_ratio_flags"] += flag
        d = parse_date(r["period_end_date"])
        if d is None:
            counts["bad_dates"] += 1
            continue
        if (r["amfi_code"], d) in seen:
            counts["duplicates"] += 1
            continue
        seen.add((r["amfi_code"], d))
        out.append({"amfi_code": r["amfi_code"], "period_end_date": d,
                    **dict(zip(cols, rets)), "expense_ratio_pct": e, "aum_cr": r["aum_cr"],
                    "is_return_anomaly": anomaly, "is_expense_ratio_out_of_range": flag})
    counts["clean_rows"] = len(out)
    return pd.DataFrame(out), counts
