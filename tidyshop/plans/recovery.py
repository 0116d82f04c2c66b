"""Recovery of dates that an export wrote in another layout than ISO.

Cleaning reads ISO dates only and turns the rest into nulls. Where the layout of a column is known,
its dates can be rewritten as ISO text first. Values that already parse are never touched, so a
wrong layout cannot change a good date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop import ORDER_COL
from tidyshop.functions.dates import parse_in_layout, parse_timestamp
from tidyshop.sources.schemas import DATE_COLUMNS

DAY_FIRST = "dd/MM/yyyy HH:mm"


def _recovered(column: str, layouts: Mapping[str, str]):
    return F.when(parse_timestamp(F.col(column)).isNull(), parse_in_layout(F.col(column), layouts.get(column, DAY_FIRST)))


def recovered_dates(raw: Mapping[str, DataFrame], layouts: Mapping[str, str] | None = None) -> DataFrame:
    """One row per value that cleaning would lose and that its column's layout explains.

    ``layouts`` maps column names to layouts; others are read as :data:`DAY_FIRST`.
    """
    parts = []
    for table, columns in DATE_COLUMNS.items():
        if table in raw:
            values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), _recovered(c, layouts or {}).alias("recovered")) for c in columns]
            found = raw[table].select((F.col(ORDER_COL) + 1).cast("bigint").alias("row_number"), F.explode(F.array(*values)).alias("v"))
            parts.append(found.where("v.recovered IS NOT NULL").select(F.lit(table).alias("table_name"), "row_number", "v.*"))
    return reduce(DataFrame.unionByName, parts)


def with_recovered_dates(raw: Mapping[str, DataFrame], layouts: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The tables that hold dates, recovered ones as ISO text and all else as it was."""
    iso = lambda c: F.date_format(_recovered(c, layouts or {}), "yyyy-MM-dd HH:mm:ss")
    return {t: raw[t].withColumns({c: F.coalesce(iso(c), F.col(c)) for c in columns}) for t, columns in DATE_COLUMNS.items() if t in raw}
