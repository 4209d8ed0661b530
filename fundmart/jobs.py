"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw feeds as Parquet tables
(``fund_master``, ``nav_history``, ``investor_transactions`` and
``scheme_performance``). Each job returns a DataFrame; jobs that store
tables write them under the session's ``spark.checkpoint.dir`` and return a
summary of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart import storage
from fundmart.plans import (
    appends, approx, cleaning, factsheets, flows, holdings, merge, models, navs, performance, profiling, reports, star, warehouse,
)
from fundmart.sources import load_csv_feed, load_feed, load_feeds


def _cleaned(spark: SparkSession, data_dir: str, *names: str) -> dict[str, cleaning.CleanedFeed]:
    taggers = {
        "nav_history": cleaning.tag_nav,
        "investor_transactions": cleaning.tag_transactions,
        "scheme_performance": cleaning.tag_performance,
    }
    names = names or tuple(taggers)
    return {n: taggers[n](load_feed(spark, data_dir, n)) for n in names}


def _staged(spark: SparkSession, data_dir: str, *names: str) -> dict[str, cleaning.CleanedFeed]:
    """The cleaned feeds from a stored copy, for jobs that use them several times: each raw feed is read once."""
    return warehouse.stage_feeds(spark, _cleaned(spark, data_dir, *names), storage.job_folder(spark, "staging"))


def _star(spark: SparkSession, data_dir: str, with_keys: bool = False) -> star.Star:
    master = load_feed(spark, data_dir, "fund_master")
    return star.build_star(master, _cleaned(spark, data_dir), with_keys=with_keys)


def _stored_cleaning(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Clean the named feeds (all by default) and store the results."""
    return warehouse.store_cleaning(spark, _cleaned(spark, data_dir, *names),
                                    storage.job_folder(spark, "cleaning"))


def _stored_star_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return warehouse.store_star_table(spark, name, df, storage.job_folder(spark, "star_tables"))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """The table from a stored copy, for steps that use it several times."""
    path = f"{storage.job_folder(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact for reports that need neither keys nor funds."""
    return star.fact_transactions(_clean_txn(spark, data_dir), None, with_keys=False)


def profile_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, padded and extreme values of every raw column."""
    return profiling.profile_columns(load_feeds(spark, data_dir))


# --- cleaning -----------------------------------------------------------------

def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date texts of the three feeds with their parsed dates."""
    return cleaning.parse_dates_report(load_feeds(spark, data_dir))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction type and KYC spellings with their canonical values."""
    return cleaning.standardize_report(load_feed(spark, data_dir, "investor_transactions"))


def coerce_numeric_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, missing and non-numeric counts per return column."""
    return cleaning.coerce_returns_report(load_feed(spark, data_dir, "scheme_performance"))


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, gap-filled price per fund and date."""
    return _stored_cleaning(spark, data_dir, "nav_history")["clean_nav_history"]


def clean_investor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated transactions, first row per transaction id."""
    return _stored_cleaning(spark, data_dir, "investor_transactions")["clean_investor_transactions"]


def clean_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, flagged and de-duplicated monthly performance rows."""
    return _stored_cleaning(spark, data_dir, "scheme_performance")["clean_scheme_performance"]


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every cleaning rule of the three feeds."""
    return _stored_cleaning(spark, data_dir)["cleaning_audit_log"]


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning removes, with its first failed rule."""
    return _stored_cleaning(spark, data_dir)["cleaning_rejects"]


def clean_csv_feeds(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Clean the three raw feeds from the CSV files in a folder for each, and list the rows that stay."""
    feeds = {n: load_csv_feed(spark, f"{deliveries_dir}/{n}", n) for n in warehouse.RECORD_COLUMNS}
    return warehouse.clean_deliveries(spark, feeds, storage.job_folder(spark, "csv_cleaning"))


def dedupe_keep_first_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line of each transaction id, no other rule applied."""
    return cleaning.first_line_per_transaction(load_feed(spark, data_dir, "investor_transactions"))


# --- star schema -------------------------------------------------------------

def build_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund dimension with dense keys in master line order."""
    return _stored_star_table(spark, "dim_fund", star.dim_fund(load_feed(spark, data_dir, "fund_master")))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over every date of the clean facts."""
    c = _staged(spark, data_dir)
    dates = star.dim_date(c["nav_history"].clean(), c["investor_transactions"].clean(),
                          c["scheme_performance"].clean())
    return _stored_star_table(spark, "dim_date", dates)


def build_dim_investor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor dimension with the state and KYC status of each period."""
    periods = _stored(spark, "investor_periods", star.investor_periods(_clean_txn(spark, data_dir, with_lineage=True)))
    return _stored(spark, "dim_investor", star.dim_investor(periods))


def build_fact_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily NAV fact keyed to both dimensions."""
    funds = star.dim_fund(load_feed(spark, data_dir, "fund_master"))
    nav = _staged(spark, data_dir, "nav_history")["nav_history"].clean()
    return _stored_star_table(spark, "fact_nav", star.fact_nav(nav, funds))


def build_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact keyed to both dimensions."""
    funds = star.dim_fund(load_feed(spark, data_dir, "fund_master"))
    feed = _staged(spark, data_dir, "investor_transactions")["investor_transactions"]
    return _stored_star_table(spark, "fact_transactions",
                              star.fact_transactions(feed.clean(with_lineage=True), funds))


def build_fact_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance fact with 0/1 flags."""
    funds = star.dim_fund(load_feed(spark, data_dir, "fund_master"))
    feed = _staged(spark, data_dir, "scheme_performance")["scheme_performance"]
    return _stored_star_table(spark, "fact_performance",
                              star.fact_performance(feed.clean(with_lineage=True), funds))


def build_fact_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly AUM fact."""
    funds = star.dim_fund(load_feed(spark, data_dir, "fund_master"))
    feed = _staged(spark, data_dir, "scheme_performance")["scheme_performance"]
    return _stored_star_table(spark, "fact_aum",
                              star.fact_aum(feed.clean(with_lineage=True), funds))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every star-schema rule, before anything is published.

    Every rule reads the same keyed tables, so they are built once, in a folder of their own."""
    folder = storage.job_folder(spark, "constraints")
    built = star.build_star(load_feed(spark, data_dir, "fund_master"), _staged(spark, data_dir))
    return star.constraint_violations(star.Star(**{
        name: warehouse.store_star_table(spark, name, df, folder) for name, df in built.tables().items()}))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund codes of the clean feeds missing from the master."""
    master = load_feed(spark, data_dir, "fund_master")
    return star.orphan_codes(master, _cleaned(spark, data_dir))


# --- the ten reports ---------------------------------------------------------

def top_funds_by_latest_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five funds by AUM on the latest snapshot date."""
    s = _star(spark, data_dir)
    return reports.top_funds_by_latest_aum(s.fact_aum, s.dim_fund)


def monthly_avg_nav_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NAV per scheme name and month."""
    s = _star(spark, data_dir)
    return reports.monthly_avg_nav_by_scheme(s.fact_nav, s.dim_fund)


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly SIP totals and growth."""
    return reports.sip_yoy_growth(_transaction_rows(spark, data_dir))


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per investor state."""
    return reports.transactions_by_state(_transaction_rows(spark, data_dir))


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds whose latest expense ratio is under 1%."""
    s = _star(spark, data_dir)
    return reports.low_expense_funds(s.fact_performance, s.dim_fund)


def top_funds_by_3y_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five funds by their latest three-year return."""
    s = _star(spark, data_dir)
    return reports.top_funds_by_3y_return(s.fact_performance, s.dim_fund)


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction split by type."""
    return reports.transaction_mix(_transaction_rows(spark, data_dir))


def kyc_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per state and KYC status."""
    return reports.kyc_by_state(_transaction_rows(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, expense ratio and fund count per category."""
    s = _star(spark, data_dir)
    return reports.category_performance(s.fact_performance, s.dim_fund)


def nav_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last NAV growth per fund."""
    s = _star(spark, data_dir)
    return reports.nav_growth(s.fact_nav, s.dim_fund)


# --- transaction analytics ---------------------------------------------------

def _clean_txn(spark: SparkSession, data_dir: str, with_lineage: bool = False) -> DataFrame:
    feed = _cleaned(spark, data_dir, "investor_transactions")["investor_transactions"]
    return feed.clean(with_lineage=with_lineage)


def _clean_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, "nav_history")["nav_history"].clean()


def _clean_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, "scheme_performance")["scheme_performance"].clean()


def monthly_net_flows_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow, outflow and net flow per fund."""
    return flows.monthly_net_flows_by_fund(_clean_txn(spark, data_dir))


def investor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity profile per investor."""
    return flows.investor_activity_summary(_clean_txn(spark, data_dir))


def sip_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIP retention by cohort month."""
    return flows.sip_cohort_retention(_clean_txn(spark, data_dir))


def top_investors_by_invested_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred largest investors by money put in."""
    return flows.top_investors_by_invested_amount(_clean_txn(spark, data_dir))


def monthly_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and amounts per transaction type."""
    return flows.monthly_type_pivot(_clean_txn(spark, data_dir))


def kyc_exposure_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per state by KYC status."""
    return flows.kyc_exposure_by_state(_clean_txn(spark, data_dir))


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids sent more than once."""
    return flows.duplicate_transaction_report(load_feed(spark, data_dir, "investor_transactions"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per trade month."""
    return flows.late_arrival_report(_clean_txn(spark, data_dir, with_lineage=True))


def redemption_ratio_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemptions against purchases per fund."""
    return flows.redemption_ratio_by_fund(_clean_txn(spark, data_dir))


def investor_sip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive SIP months per investor."""
    return flows.investor_sip_streaks(_clean_txn(spark, data_dir))


def state_fund_house_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors per state and fund house."""
    return flows.state_fund_house_penetration(_clean_txn(spark, data_dir),
                                              load_feed(spark, data_dir, "fund_master"))


def month_close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's net flow as it was known at every later month close."""
    return flows.month_close_revisions(load_feed(spark, data_dir, "investor_transactions"))


def funds_held_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of funds that the same investors buy."""
    return flows.funds_held_together(_stored(spark, "fund_baskets", flows.fund_baskets(_clean_txn(spark, data_dir))))


# --- price analytics -----------------------------------------------------------

def daily_nav_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day NAV returns."""
    return navs.daily_nav_returns(_clean_nav(spark, data_dir))


def rolling_nav_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 20-return volatility."""
    return navs.rolling_nav_volatility(navs.daily_nav_returns(_clean_nav(spark, data_dir)))


def max_drawdown_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest peak-to-trough fall per fund."""
    return navs.max_drawdown_per_fund(_clean_nav(spark, data_dir))


def month_end_nav_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last NAV per fund and month."""
    return navs.month_end_nav_snapshot(_clean_nav(spark, data_dir))


def monthly_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month returns from month-end prices."""
    return navs.monthly_fund_returns(navs.month_end_nav_snapshot(_clean_nav(spark, data_dir)))


def nav_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weekdays and weekend prices per fund."""
    return navs.nav_calendar_gaps(_clean_nav(spark, data_dir))


def nav_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-linear NAV trend per fund."""
    return navs.nav_trend_regression(_clean_nav(spark, data_dir))


def fund_peer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each fund against its category."""
    return navs.fund_peer_risk(monthly_fund_returns(spark, data_dir),
                               load_feed(spark, data_dir, "fund_master"))


def sip_return_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worth and return of a monthly SIP in each fund."""
    return navs.sip_return_by_fund(_clean_nav(spark, data_dir))


# --- performance analytics ---------------------------------------------------------

def fund_house_aum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund house AUM shares on the latest period."""
    return performance.fund_house_aum_share(_clean_perf(spark, data_dir),
                                            load_feed(spark, data_dir, "fund_master"))


def category_monthly_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUM and expense ratio per category and period."""
    return performance.category_monthly_aum(_clean_perf(spark, data_dir),
                                            load_feed(spark, data_dir, "fund_master"))


def performance_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged performance rows per period."""
    return performance.performance_flag_summary(_clean_perf(spark, data_dir))


def category_return_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds ranked within category by latest one-year return."""
    return performance.category_return_rank(_clean_perf(spark, data_dir),
                                            load_feed(spark, data_dir, "fund_master"))


def aum_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUM change between reported months."""
    return performance.aum_month_over_month_growth(_clean_perf(spark, data_dir))


def aum_forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend AUM forecast per fund."""
    return performance.aum_forecast_next_month(_clean_perf(spark, data_dir))


def reported_vs_nav_return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against NAV-implied one-year returns."""
    return performance.reported_vs_nav_return_gap(_clean_perf(spark, data_dir),
                                                  _clean_nav(spark, data_dir))


def fund_flow_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUM changes split into flows, market movement and the rest."""
    return factsheets.fund_flow_attribution(_clean_perf(spark, data_dir), _clean_nav(spark, data_dir),
                                            _clean_txn(spark, data_dir))


def fund_monthly_factsheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of key figures per fund and month."""
    return factsheets.fund_monthly_factsheet(
        load_feed(spark, data_dir, "fund_master"), _clean_nav(spark, data_dir),
        _clean_txn(spark, data_dir), _clean_perf(spark, data_dir))


# --- holdings ------------------------------------------------------------------------

def _staged_trades(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean transactions and prices, stored once."""
    feeds = _staged(spark, data_dir, "investor_transactions", "nav_history")
    return feeds["investor_transactions"].clean(), feeds["nav_history"].clean()


def investor_holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value per investor and fund."""
    return holdings.investor_holdings_value(*_staged_trades(spark, data_dir))


def investor_realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gain of every redemption, oldest units first."""
    return holdings.investor_realised_gains(*_staged_trades(spark, data_dir))


def state_monthly_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the units held in each state at every month's end."""
    c = _staged(spark, data_dir, "nav_history", "investor_transactions")
    return holdings.state_monthly_assets(c["investor_transactions"].clean(), c["nav_history"].clean())


def nav_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected prices that cleaning ignores, and the units they gained or cost investors."""
    c = _staged(spark, data_dir, "nav_history", "investor_transactions")
    return holdings.nav_restatement_impact(c["investor_transactions"].clean(), c["nav_history"].clean(),
                                           load_feed(spark, data_dir, "nav_history"))


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-weighted annual return per investor."""
    return holdings.investor_xirr(*_staged_trades(spark, data_dir))


# --- approximate answers -------------------------------------------------------------

def approx_distinct_investors_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct investors per fund."""
    return approx.approx_distinct_investors_by_fund(_clean_txn(spark, data_dir))


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per type."""
    return approx.approx_amount_quantiles_by_type(_clean_txn(spark, data_dir))


def approx_heavy_hitter_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds with at least one percent of transactions."""
    return approx.approx_heavy_hitter_funds(_clean_txn(spark, data_dir))


def approx_median_nav_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median NAV per category and month."""
    return approx.approx_median_nav_by_category_month(_clean_nav(spark, data_dir),
                                                      load_feed(spark, data_dir, "fund_master"))


def sampled_sip_total_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly SIP totals estimated from a ten percent sample."""
    return approx.sampled_sip_total_estimate(_clean_txn(spark, data_dir))


# --- stored outputs ------------------------------------------------------------

def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    import hashlib
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return storage.job_folder(spark, job, tag)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and replace the six star tables together; their row counts."""
    master = load_feed(spark, data_dir, "fund_master")
    _, counts = warehouse.load_star(spark, master, _cleaned(spark, data_dir),
                                    _folder(spark, "star", data_dir))
    return counts


def append_months_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a new star month by month; what each month added to each table."""
    return appends.append_months(spark, load_feed(spark, data_dir, "fund_master"), _cleaned(spark, data_dir),
                                 storage.job_folder(spark, "appended_star"))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, then compare source and loaded row counts."""
    master = load_feed(spark, data_dir, "fund_master")
    cleaned = _staged(spark, data_dir)
    version, _ = warehouse.load_star(spark, master, cleaned, _folder(spark, "star", data_dir))
    return warehouse.reconcile(spark, master, cleaned, version)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from raw feeds to stored reports."""
    return warehouse.refresh(spark, load_feeds(spark, data_dir), _folder(spark, "warehouse", data_dir))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feeds through headered CSV and back."""
    folder = storage.job_folder(spark, "csv_round_trip")
    return warehouse.csv_round_trip(spark, _cleaned(spark, data_dir), folder)


def star_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star tables through storage and SQL views and back."""
    master = load_feed(spark, data_dir, "fund_master")
    folder = storage.job_folder(spark, "star_round_trip")
    return warehouse.star_round_trip(spark, master, _cleaned(spark, data_dir), folder)


def incremental_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's daily arrival batches into a fresh clean table."""
    folder = storage.job_folder(spark, "transactions_merge")
    raw = load_feed(spark, data_dir, "investor_transactions")
    return merge.merge_daily_batches(spark, folder, raw, batches_per_run=200)


# --- models ----------------------------------------------------------------------------

def fund_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of fund profiles."""
    return models.fund_profile_clustering(_clean_nav(spark, data_dir), _clean_txn(spark, data_dir),
                                          _clean_perf(spark, data_dir))


def redemption_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor's modelled chance of redeeming in the next 90 days."""
    scores, _ = models.redemption_propensity_model(
        _staged(spark, data_dir, "investor_transactions")["investor_transactions"].clean())
    return scores


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each clean transaction is for its investor, fund and type."""
    return models.transaction_anomaly_scores(_clean_txn(spark, data_dir))
