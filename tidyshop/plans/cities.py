"""One standard name for all spellings of a city."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def tidy_name(city: str) -> str:
    """The name without mis-decoding, case and superfluous white space.

    Text whose characters, taken as bytes, are valid UTF-8 was read in the wrong encoding."""
    try:
        city = city.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return " ".join(city.lower().split())


def without_accents(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))


@F.arrow_udf(StructType([StructField("tidy", StringType()), StructField("plain", StringType())]))
def _names(cities: pa.Array) -> pa.Array:
    tidy = [tidy_name(c) for c in cities.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(tidy, pa.string()), pa.array([without_accents(t) for t in tidy], pa.string())], ["tidy", "plain"])


def standardize_city_names(places: DataFrame) -> DataFrame:
    """``standard_city`` and ``row_count`` of each ``state`` and ``city`` as spelled in ``places``.

    Names in a state that differ only in accents are one city; its standard name is the tidy form with the
    most rows, ties to the smallest. Rows with a null state or city are left out. Only distinct spellings are
    looked at one by one.
    """
    spellings = places.where("state IS NOT NULL AND city IS NOT NULL").groupBy("state", "city").agg(F.count("*").alias("row_count"))
    named = spellings.withColumn("_name", _names("city")).select("state", "city", "row_count", "_name.*")
    forms = named.groupBy("state", "plain", "tidy").agg(F.sum("row_count").alias("_rows"))
    best = forms.groupBy("state", "plain").agg(F.min_by("tidy", F.struct(-F.col("_rows"), "tidy")).alias("standard_city"))
    return named.join(best, ["state", "plain"]).select("state", "city", "standard_city", "row_count")
