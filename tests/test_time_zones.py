"""Results do not depend on the time zone of the session; times lie in an hour that one zone skips."""

from tidyshop.functions.time import days_between_floor, hour_start, timestamp_literal
from tidyshop.sources.load import table_path


def test_equal_results_in_two_zones(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.sql("SELECT timestamp_ntz'2017-10-15 00:30:00' AS a, timestamp_ntz'2017-10-16 00:30:00' AS b")
            latest = timestamp_literal(rows.first().b)
            found = rows.select(
                days_between_floor("a", "b"), days_between_floor("b", "a"), days_between_floor("b", latest), hour_start("a").cast("string")
            ).first()
            results.append(tuple(found))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == [(1, -1, 0, "2017-10-15 00:00:00")] * 2


def test_table_paths_keep_their_scheme():
    assert table_path("s3a://bucket/raw/", "orders") == "s3a://bucket/raw/orders.parquet"
    assert table_path("hdfs://name/raw", "orders", "csv") == "hdfs://name/raw/orders.csv"
