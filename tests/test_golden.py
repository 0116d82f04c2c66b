"""A hand-worked end-to-end case: nine tiny CSV tables through loading, cleaning and
the master table. The rows are made up for the test."""

import datetime as dt
import os

import pytest

from tidyshop.plans.audits import dedup_audit
from tidyshop.plans.cleaners import clean_all
from tidyshop.plans.master import master_table
from tidyshop.sources.load import load_tables

FILES = {
    "shop_orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 23:00:00,2018-01-01 23:30:00,2018-01-02 08:00:00,2018-01-04 01:00:00,2018-01-10 00:00:00
o1,c1,canceled,2018-01-01 23:00:00,,,,
o2,c2,shipped,2018-02-01 12:00:00,########,,########,2018-02-10 00:00:00
o3,c3,delivered,2018-03-01 12:00:00,2018-02-30 00:00:00,,2018-03-01 11:00:00,
o4,c3,unavailable,2018-04-01 00:00:00,,,,
o4,c3,delivered,2018-04-01 00:00:00,,,,
o5,c9,created,2017-10-15 00:00:00,,,,
o6,c1,Delivered,2018-06-01 00:00:00,,,,
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2018-01-03 00:00:00,100.0,10.5
o1,1,p1,s1,2018-01-03 00:00:00,100.0,10.5
o1,2,p3,s2,########,0.0,5.0
o1,2,p3,s2,,0.0,5.0
o2,1,p4,s9,2018-02-03 00:00:00,20.0,0.0
o3,1,p1,s1,2018-03-03 00:00:00,-1.0,2.0
o3,2,p1,s1,2018-03-03 00:00:00,NaN,2.0
""",
    "customers": """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city
c1,u1,01037,sÃ£o paulo
c2,u1,01037,sÃ£o paulo
c3,u3,20000,SÃO GONÇALO
""",
    "sellers": """seller_id,seller_city
s1,maringÃ¡
s2,goiÃ¢nia
s1,curitiba
""",
    "products": """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,livros,100,10,1,5
p2,livros,201,20,2,6
p3,livros,,,3,7
p1,livros,9000,90,9,9
p4,,500,50,5,5
p5,jogos,,30,3,3
""",
    "product_translation": """product_category_name,product_category_name_english
livros,books
""",
    "payments": """order_id,payment_type,payment_installments,payment_value
o1," Voucher ",1,15.5
o1,CREDIT_CARD,3,90.0
o1,voucher,1,10.0
o2,boleto,1,10.0
o2,boleto,1,10.0
o3,boleto,9,-5.0
""",
    "reviews": """review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,,,2018-01-06 00:00:00,2018-01-07 10:00:00
r2,o1,4,Ã³timo,nÃ£o atrasou,2018-01-05 00:00:00,########
r3,o2,9,,ruim,2018-02-05 00:00:00,
r3,o2,2,"diz ""ok"",
mas",N/A,2018-02-06 00:00:00,
r1,o3,1,,outro,2018-03-05 00:00:00,
""",
    "geolocation": """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01037,-23.5,-46.6,sÃ£o paulo,SP
1037,-23.6,-46.7,sao paulo,SP
20000,95.0,-43.2,rio de janeiro,RJ
20000,-22.9,-43.2,rio de janeiro,RJ
30000,90.0,-180.0,limite,MG
""",
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in FILES.items():
        os.makedirs(root / f"{name}.csv")
        (root / f"{name}.csv" / "part-0.csv").write_text(text, encoding="utf-8")
    tables, outcomes = load_tables(spark, str(root), fmt="csv")
    assert all(o.loaded for o in outcomes)
    return tables


def test_cleaned_row_counts(golden):
    cleaned = clean_all(golden)
    counts = {n: df.count() for n, df in cleaned.items()}
    assert counts == {
        "shop_orders": 4, "order_items": 3, "customers": 2, "sellers": 2, "products": 5,
        "product_translation": 1, "payments": 5, "reviews": 3, "geolocation": 2,
    }


def test_dedup_audit(golden):
    got = {r["table_name"]: (r["rows_before"], r["rows_removed"]) for r in dedup_audit(golden).collect()}
    assert got == {
        "geolocation": (5, 2), "shop_orders": (8, 2), "order_items": (5, 2), "customers": (3, 1),
        "sellers": (3, 1), "products": (6, 1), "reviews": (4, 1),
    }


def test_products_imputation(golden):
    p = {r["product_id"]: r for r in clean_all(golden)["products"].collect()}
    assert p["p1"]["product_weight_g"] == 100.0
    assert p["p3"]["product_weight_g"] == 150.5 and p["p3"]["product_length_cm"] == 15.0
    assert p["p4"]["product_weight_g"] is None and p["p4"]["product_width_cm"] is None
    assert p["p5"]["product_weight_g"] is None and p["p5"]["product_length_cm"] == 30.0
    assert p["p1"]["product_category_name_english"] == "books" and p["p5"]["product_category_name_english"] is None


def test_master(golden):
    m = master_table(clean_all(golden))
    assert len(m.columns) == 42  # declared columns absent from the files come back as nulls
    rows = sorted(m.collect(), key=lambda r: (r["order_id"], r["order_item_id"] or 0))
    assert [(r["order_id"], r["order_item_id"]) for r in rows] == [("o1", 1), ("o1", 2), ("o2", 1), ("o3", None), ("o5", None)]
    o11, o12, o21, o3, o5 = rows
    assert o11["customer_city"] == "são paulo" and o11["seller_city"] == "maringá"
    assert o11["payment_type"] == "voucher, credit_card" and o11["payment_installments"] == 3
    assert o11["payment_value"] == pytest.approx(115.5) and o11["review_score"] == 4.5
    assert o11["review_creation_date"] == dt.datetime(2018, 1, 6)
    assert o11["review_comment_message"] == "não atrasou"
    assert o11["customer_lat"] == -23.5 and o11["order_item_total"] == 110.5 and o11["delivery_days"] == 2
    assert o12["product_weight_g"] == 150.5 and o12["seller_city"] == "goià¢nia" and o12["order_item_total"] == 5.0
    assert o21["customer_city"] is None and o21["payment_type"] == "boleto" and o21["payment_value"] == 20.0
    assert o21["review_score"] == 2.0 and o21["review_creation_date"] == dt.datetime(2018, 2, 6)
    assert o21["review_comment_message"] is None and o21["delivery_days"] is None
    assert o3["customer_city"] == "SàO GONÇALO" and o3["delivery_days"] == -1 and o3["payment_type"] is None
    assert o5["customer_city"] is None and o5["delivery_days"] is None


def test_absent_table_is_reported(spark, tmp_path):
    os.makedirs(tmp_path / "shop_orders.csv")
    (tmp_path / "shop_orders.csv" / "p.csv").write_text(FILES["shop_orders"], encoding="utf-8")
    tables, outcomes = load_tables(spark, str(tmp_path), fmt="csv")
    status = {o.table_name: o.loaded for o in outcomes}
    assert status["shop_orders"] and not status["customers"]
    m = master_table(clean_all(tables))
    assert m.count() == 4 and "delivery_days" in m.columns
