import datetime as dt
import math

from pyspark.sql import functions as F

from tidyshop.functions import days_between_floor, haversine_km, hours_between, parse_timestamp, repair_text, strip_all_whitespace
from tidyshop.functions.text import CORRECTED_RULES


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_repair_rules_in_order(spark):
    assert _one(spark, repair_text, "sÃ£o paulo") == "são paulo"
    assert _one(spark, repair_text, "maringÃ¡") == "maringá"
    assert _one(spark, repair_text, "bras" + "Ã\u00ad" + "lia") == "brasília"
    assert _one(spark, repair_text, "iguaÃ§u") == "iguaçu"
    # The bare rule comes eighth, so the four rules after it never fire.
    assert _one(spark, repair_text, "goiÃ¢nia") == "goià¢nia"
    assert _one(spark, repair_text, "vocÃª") == "vocàª"
    assert _one(spark, repair_text, "SÃO GONÇALO") == "SàO GONÇALO"
    assert _one(spark, repair_text, None) is None
    assert _one(spark, repair_text, " keep  Case ") == " keep  Case "


def test_corrected_rules_are_opt_in(spark):
    fixed = _one(spark, lambda c: repair_text(c, CORRECTED_RULES), "goiÃ¢nia vocÃª SÃO")
    assert fixed == "goiânia você SÃO"


def test_parse_timestamp(spark):
    cases = {
        "2018-01-01 23:00:00": dt.datetime(2018, 1, 1, 23, 0),
        "2018-01-01": dt.datetime(2018, 1, 1),
        "2018-01-01T10:11:12.5": dt.datetime(2018, 1, 1, 10, 11, 12, 500000),
        "2018-02-30 00:00:00": None,
        "02/10/2017 10:56": None,
        "########": None,
        "nan": None,
        "NaN": None,
        "not a date": None,
        "2018-1-1": None,
        "2018": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", parse_timestamp("v").alias("t")).collect()
    for r in rows:
        assert r["t"] == cases[r["v"]], r


def test_strip_all_whitespace(spark):
    assert _one(spark, strip_all_whitespace, "  voucher\t\n") == "voucher"
    assert _one(spark, strip_all_whitespace, "debit card ") == "debit card"
    assert _one(spark, strip_all_whitespace, "\x1cboleto\r") == "boleto"
    assert _one(spark, strip_all_whitespace, None) is None


def test_days_are_floored_elapsed_time(spark):
    df = spark.createDataFrame(
        [("2018-01-01 23:00:00", "2018-01-02 01:00:00"), ("2018-03-01 12:00:00", "2018-03-01 11:00:00"),
         ("2018-01-01 23:00:00", "2018-01-04 01:00:00"), (None, "2018-01-01 00:00:00")],
        "a string, b string",
    ).select(parse_timestamp("a").alias("a"), parse_timestamp("b").alias("b"))
    got = [r[0] for r in df.select(days_between_floor("a", "b")).collect()]
    assert got == [0, -1, 2, None]
    hours = df.select(hours_between("a", "b")).first()[0]
    assert hours == 2.0


def test_haversine(spark):
    df = spark.createDataFrame([(-23.5, -46.6, -22.9, -43.2)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    lat1, lng1, lat2, lng2 = map(math.radians, (-23.5, -46.6, -22.9, -43.2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    assert abs(km - 2 * 6371 * math.asin(math.sqrt(h))) < 1e-9
