"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<table>.parquet`` data sets. Every function
loads what it needs, runs the job lazily and returns the result DataFrame without
the internal position column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshop import ORDER_COL
from tidyshop.operators.profile import quality_report as _quality_report
from tidyshop.plans import audits as A
from tidyshop.plans import cities
from tidyshop.plans import cleaners as C
from tidyshop.plans import forecast, labels
from tidyshop.plans import master as M
from tidyshop.plans import operations as O
from tidyshop.plans import persons as P
from tidyshop.plans import recovery
from tidyshop.plans import rollups as R
from tidyshop.plans import sales as S
from tidyshop.sources.load import load_report, load_tables
from tidyshop.sources.schemas import TABLE_NAMES


def _load(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    tables, _ = load_tables(spark, source_dir, names or TABLE_NAMES)
    return tables


def _out(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_COL) if ORDER_COL in df.columns else df


def cleaned_tables(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    """Cleaned versions of the named tables (all nine by default)."""
    names = names or TABLE_NAMES
    wanted = set(names)
    if "products" in wanted:
        wanted.add("product_translation")
    tables = _load(spark, source_dir, *[n for n in TABLE_NAMES if n in wanted])
    cleaned = C.clean_all(tables)
    return {n: cleaned[n] for n in names if n in cleaned}


def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, outcomes = load_tables(spark, source_dir, TABLE_NAMES)
    return load_report(spark, tables, outcomes)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _quality_report(_load(spark, source_dir))


def clean_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_geolocation(_load(spark, source_dir, "geolocation")["geolocation"]))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_orders(_load(spark, source_dir, "shop_orders")["shop_orders"]))


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_order_items(_load(spark, source_dir, "order_items")["order_items"]))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_customers(_load(spark, source_dir, "customers")["customers"]))


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_sellers(_load(spark, source_dir, "sellers")["sellers"]))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir, "products", "product_translation")
    return _out(C.clean_products(t["products"], t.get("product_translation")))


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_payments(_load(spark, source_dir, "payments")["payments"]))


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _out(C.clean_reviews(_load(spark, source_dir, "reviews")["reviews"]))


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.payments_per_order(cleaned_tables(spark, source_dir, "payments")["payments"])


def reviews_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.reviews_per_order(cleaned_tables(spark, source_dir, "reviews")["reviews"])


def customer_geo_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_geo_lookup(cleaned_tables(spark, source_dir, "geolocation")["geolocation"])


def category_median_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir, "products", "product_translation")
    joined = C.dedup_products_with_translation(t["products"], t.get("product_translation"))
    return R.category_median_dimensions(joined)


def delivery_days_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.delivery_days_per_order(cleaned_tables(spark, source_dir, "shop_orders")["shop_orders"])


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.master_table(cleaned_tables(spark, source_dir))


def join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.join_audit(cleaned_tables(spark, source_dir))


# ---------------------------------------------------------------- analytics


def _master(spark: SparkSession, source_dir: str, *extra: str) -> DataFrame:
    """The master without locations and sellers, unless named in ``extra``. Both have one row
    per key, so leaving them out changes no row, and most reports use none of their columns."""
    names = [n for n in TABLE_NAMES if n not in ("geolocation", "sellers") or n in extra]
    return M.master_table(cleaned_tables(spark, source_dir, *names))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items")
    return S.lines_of_clean_orders(c["order_items"], c["shop_orders"])


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.review_score_by_category(_master(spark, source_dir))


def review_score_vs_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "reviews")
    return O.review_score_vs_delay(c["shop_orders"], R.reviews_per_order(c["reviews"]))


def _history(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = _load(spark, source_dir, "shop_orders", "customers", "payments")
    orders = C.clean_orders(raw["shop_orders"])
    ppo = R.payments_per_order(C.clean_payments(raw["payments"]))
    return P.customer_order_history(orders, raw["customers"], ppo), orders


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)[0]


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "shop_orders", "customers")
    return P.repeat_customer_rate(C.clean_orders(raw["shop_orders"]), raw["customers"])


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    history, orders = _history(spark, source_dir)
    return P.rfm_scores(history, orders)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "shop_orders", "customers")
    return P.monthly_cohort_retention(C.clean_orders(raw["shop_orders"]), raw["customers"])


def customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.customers_by_city(cleaned_tables(spark, source_dir, "customers")["customers"])


def order_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "shop_orders", "customers")
    return P.order_gap_days(C.clean_orders(raw["shop_orders"]), raw["customers"])


def churn_labels_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "shop_orders", "customers", "payments", "reviews")
    paid = R.payments_per_order(C.clean_payments(raw["payments"]))
    return labels.churn_labels_by_month(C.clean_orders(raw["shop_orders"]), raw["customers"], paid, C.clean_reviews(raw["reviews"]))


def standardize_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "customers", "sellers", "geolocation")
    names = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}
    places = [raw[t].select(F.col(f"{n}_state").alias("state"), F.col(f"{n}_city").alias("city")) for t, n in names.items()]
    return cities.standardize_city_names(places[0].unionByName(places[1]).unionByName(places[2]))


def product_pairs_copurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.product_pairs_copurchase(_lines(spark, source_dir))


def monthly_active_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items")
    return O.monthly_active_sellers(c["order_items"], c["shop_orders"])


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "customers")
    return O.delivery_performance_by_state(c["shop_orders"], c["customers"])


def late_delivery_rate_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.late_delivery_rate_by_seller(_master(spark, source_dir))


def approval_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.approval_lag_stats(cleaned_tables(spark, source_dir, "shop_orders")["shop_orders"])


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.seller_scorecard(_master(spark, source_dir, "sellers"))


def top_sellers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items", "sellers")
    return O.top_sellers_per_state(S.lines_of_clean_orders(c["order_items"], c["shop_orders"]), c["sellers"])


def running_revenue_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items")
    return O.running_revenue_by_seller(c["order_items"], c["shop_orders"])


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir)
    return O.seller_customer_distance(M.master_table(c), c["geolocation"])


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.freight_share_by_state(_master(spark, source_dir))


def nearest_seller_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items", "sellers", "customers", "geolocation")
    products = C.apply_steps(_load(spark, source_dir, "products")["products"], C.PRODUCT_STEPS)
    lines = S.lines_of_clean_orders(c["order_items"], c["shop_orders"])
    return O.nearest_seller_by_category(lines, products, c["sellers"], c["customers"], c["geolocation"])


def geo_order_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.geo_order_density(_master(spark, source_dir, "geolocation"))


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.review_response_time(cleaned_tables(spark, source_dir, "reviews")["reviews"])


def seller_response_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.seller_response_sla(cleaned_tables(spark, source_dir, "reviews")["reviews"], _lines(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.daily_sales(_master(spark, source_dir))


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.monthly_category_revenue(_master(spark, source_dir))


def revenue_rollup_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.revenue_rollup_state_month(_master(spark, source_dir))


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.order_status_funnel(cleaned_tables(spark, source_dir, "shop_orders")["shop_orders"])


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.payment_type_mix(cleaned_tables(spark, source_dir, "payments")["payments"])


def payment_installment_value_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.payment_installment_value_bands(cleaned_tables(spark, source_dir, "payments")["payments"])


def installment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.installment_distribution(cleaned_tables(spark, source_dir, "payments")["payments"])


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items")
    return S.basket_size_distribution(c["shop_orders"], c["order_items"])


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_products_by_revenue(_lines(spark, source_dir))


def category_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.category_price_percentiles(_master(spark, source_dir))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items", "products")
    daily = forecast.daily_lines(c["order_items"], c["shop_orders"], c["products"])
    return forecast.category_demand_forecast(daily)


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items", "payments")
    return S.order_payment_reconciliation(c["shop_orders"], c["order_items"], c["payments"])


def review_words_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "order_items", "products", "reviews")
    return S.review_words_by_category(c["reviews"], S.lines_of_clean_orders(c["order_items"], c["shop_orders"]), c["products"])


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.month_over_month_growth(_master(spark, source_dir))


def approx_distinct_persons_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "shop_orders", "customers")
    return P.approx_distinct_persons_by_state_month(C.clean_orders(raw["shop_orders"]), raw["customers"])


def approx_delivery_day_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "shop_orders", "customers")
    return O.approx_delivery_day_quantiles(c["shop_orders"], c["customers"])


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.heavy_hitter_products(_lines(spark, source_dir))


def geolocation_city_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.geolocation_city_mode(_load(spark, source_dir, "geolocation")["geolocation"])


# ---------------------------------------------------------------- audits
def dedup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dedup_audit(_load(spark, source_dir))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the rejected rows (all raw columns) as quarantine tables below the
    session's checkpoint folder and returns their listing read back from them."""
    from tidyshop.session import work_dir

    rejected = A.rejected_rows(_load(spark, source_dir))
    out = work_dir(spark, "quarantine", fresh=True)
    A.write_quarantine(rejected, out)
    written = {n: spark.read.parquet(f"{out}/quarantine_{n}") for n in rejected}
    return A.quarantine_listing(written)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.orphan_references(cleaned_tables(spark, source_dir))


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.date_parse_failures(_load(spark, source_dir, "shop_orders", "order_items", "reviews"))


def recover_misformatted_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the tables with recovered dates below the session's checkpoint folder and
    returns the list of recovered values."""
    from tidyshop.session import work_dir

    raw = _load(spark, source_dir, "shop_orders", "order_items", "reviews")
    out = work_dir(spark, "recovered_dates", fresh=True)
    for name, table in recovery.with_recovered_dates(raw).items():
        _out(table).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return recovery.recovered_dates(raw)


def text_repair_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.text_repair_changes(_load(spark, source_dir, "customers", "sellers", "reviews", "geolocation"))


def duplicate_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.duplicate_key_conflicts(_load(spark, source_dir, "shop_orders", "customers", "sellers", "products", "reviews"))


def zip_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    c = cleaned_tables(spark, source_dir, "customers", "geolocation")
    return A.zip_coverage(c["customers"], c["geolocation"])


def category_translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _load(spark, source_dir, "products", "product_translation")
    return A.category_translation_coverage(C.apply_steps(raw["products"], C.PRODUCT_STEPS), raw["product_translation"])


# ---------------------------------------------------------------- outputs
def _export_dir(spark: SparkSession) -> str:
    from tidyshop.session import work_dir

    return work_dir(spark, "prepared")


def export_cleaned_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every loaded table (cleaned where a cleaner exists) as CSV below the
    session's checkpoint folder; returns rows written per table."""
    from tidyshop.plans.prepare import export_cleaned_tables as _export

    written = _export(cleaned_tables(spark, source_dir), _export_dir(spark))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def export_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the master table as CSV below the session's checkpoint folder."""
    from tidyshop.plans.prepare import export_master as _export

    cleaned = cleaned_tables(spark, source_dir)
    result = _export(M.master_table(cleaned) if "shop_orders" in cleaned else None, _export_dir(spark))
    rows = [] if result is None else [result]
    return spark.createDataFrame(rows, "row_count bigint, column_count bigint")


def prepare_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole preparation, written below the session's checkpoint folder."""
    from tidyshop.plans.prepare import prepare_all as _prepare

    return _prepare(spark, source_dir, _export_dir(spark))


def master_incremental_merge(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applies the raw files as batches (the k-th file of every table per batch) to a stored
    master and returns the stored table.

    With ``state_dir``, a later call goes on after the last committed batch; without it, the store is a new
    folder below the session's checkpoint folder."""
    from tidyshop.plans.incremental import apply_batches
    from tidyshop.sources.files import data_set_files
    from tidyshop.session import work_dir

    files = {t: data_set_files(spark, f"{source_dir}/{t}.parquet") for t in TABLE_NAMES}
    return apply_batches(spark, {t: f for t, f in files.items() if f}, state_dir or work_dir(spark, "master_store", fresh=True))


def final_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of every cleaned table (product_translation as loaded) and of
    the master, without writing anything: the closing summary of a preparation run."""
    from tidyshop.operators.profile import table_shape

    cleaned = cleaned_tables(spark, source_dir)
    parts = [table_shape(df, name) for name, df in cleaned.items()]
    if "shop_orders" in cleaned:
        parts.append(table_shape(M.master_table(cleaned), "master"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_state_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.customer_state_migration(_load(spark, source_dir, "customers")["customers"])
