import datetime as dt

from pyspark.sql import functions as F

from fundmart.functions import parse_mixed_date, round_ratio, standardize, to_number
from fundmart.schemas import KYC_STATUSES, TRANSACTION_TYPES


def test_parse_mixed_date_forms_and_failures(spark):
    # Made-up date texts, including deliberately malformed ones.
    cases = [
        ("2024-03-04", dt.date(2024, 3, 4)),
        ("04-03-2024", dt.date(2024, 3, 4)),
        ("04/03/2024", dt.date(2024, 3, 4)),
        ("4/3/2024", dt.date(2024, 3, 4)),
        ("2024-3-4", dt.date(2024, 3, 4)),
        (" 2024-03-04\t", dt.date(2024, 3, 4)),
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("31/02/2024", None),
        ("2025-6-31", None),
        ("2024-03-05T00:00:00", None),
        ("Mar 5 2024", None),
        ("2024/03/05", None),
        ("05.11.2023", None),
        ("03/13/2024", None),
        ("tbd", None),
        ("", None),
        (None, None),
        ("२०२४-03-04", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["d"] for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert got == [d for _, d in cases]


def test_standardize_strips_unicode_space_and_case_only(spark):
    # Made-up spellings, including look-alike letters and doubled spaces.
    cases = [
        ("\tS.I.P.", "SIP"), ("SIP\xa0", "SIP"), ("Redeem ", "Redemption"),
        (" Lump Sum ", "Lumpsum"), ("LUMPSUM", "Lumpsum"), ("Lump  Sum", None), ("S.I.P", None),
        ("SİP", None), ("ＳＩＰ", None), ("", None), (None, None), ("switch", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["c"] for r in df.select(standardize("t", TRANSACTION_TYPES).alias("c")).collect()]
    assert got == [c for _, c in cases]
    kyc = spark.createDataFrame([("KYC Verified",), (" pending ",), ("Verfied",)], "t string")
    assert [r["c"] for r in kyc.select(standardize("t", KYC_STATUSES).alias("c")).collect()] == [
        "Verified", "Pending", None]


def test_to_number_rejects_junk_and_missing(spark):
    # Made-up return texts, including junk and digits of another script.
    cases = [("12.5", 12.5), (" 16.55 ", 16.55), ("1.5664e+01", 15.664), ("-3", -3.0),
             (".5", 0.5), ("N/A", None), ("nan", None), ("inf", None), ("1d", None),
             ("12,5", None), ("err", None), ("१२", None), ("", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["v"] for r in df.select(to_number("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(20003, 2), (-20003, 2), (1, 3), (2, 3), (5, 0), (None, 4)],
                               "n long, d long")
    got = [r["r"] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [10001.5, -10001.5, 0.33, 0.67, None, None]
