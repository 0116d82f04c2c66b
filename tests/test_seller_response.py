"""Share of reviews answered in time; all rows are made up for the test."""

from tidyshop.plans.operations import seller_response_sla


def test_reviews_count_once_per_seller(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "a"), ("o3", None)], "order_id string, seller_id string")
    reviews = spark.sql("""
        SELECT order_id, CAST(c AS timestamp_ntz) AS review_creation_date, CAST(a AS timestamp_ntz) AS review_answer_timestamp
        FROM VALUES ('o1', '2018-01-01 00:00:00', '2018-01-03 00:00:00'), ('o2', '2018-01-01 00:00:00', '2018-01-03 00:00:01'),
                    ('o2', '2018-01-01 00:00:00', NULL), ('o2', NULL, '2018-01-01 00:00:00'), ('o2', '2018-01-05 00:00:00', '2018-01-01 00:00:00')
             AS t(order_id, c, a)""")
    rows = {tuple(r) for r in seller_response_sla(reviews, lines).collect()}
    assert rows == {("a", 4, 2, 0.5), ("b", 1, 1, 1.0)}
