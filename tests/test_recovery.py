"""Dates in another layout; the rows are made up for the test."""

from tidyshop.plans import recovery


def test_only_lost_dates_are_recovered(spark):
    values = ["02/10/2017 10:56", "31/02/2017 10:00", "not a date", "2017-10-02", None, " 02/10/2017 10:56", "02/10/2017 10:56\n", "2/10/2017 10:56"]
    raw = {"order_items": spark.createDataFrame(list(enumerate(values)), "_ord bigint, shipping_limit_date string")}
    rows = [(r.row_number, r.raw_value, str(r.recovered)) for r in recovery.recovered_dates(raw).collect()]
    assert rows == [(1, values[0], "2017-10-02 10:56:00")]
    fixed = recovery.with_recovered_dates(raw)["order_items"].orderBy("_ord").collect()
    assert [r.shipping_limit_date for r in fixed] == ["2017-10-02 10:56:00", *values[1:]]
    other = recovery.recovered_dates(raw, {"shipping_limit_date": "MM/dd/yyyy HH:mm"}).collect()
    assert [str(r.recovered) for r in other] == ["2017-02-10 10:56:00"]
