"""Parsing of raw date text into ``timestamp_ntz``.

A value parses when it is an ISO date ``yyyy-MM-dd``, optionally followed by a time
``HH:mm:ss`` (separated by a space or ``T``, fractions of a second allowed), and names
a real calendar instant. Everything else becomes null: spreadsheet overflow marks
(``########``), ``nan``, other layouts such as ``02/10/2017 10:56``, impossible dates
such as ``2018-02-30`` and words. Parsing never drops a row.

``try_cast`` to ``timestamp_ntz`` is used (not ``to_timestamp``) because it neither
raises under ANSI mode nor shifts wall-clock times that fall in a daylight-saving gap
of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values treated as missing before parsing.
DATE_SENTINELS: tuple[str, ...] = ("########", "nan", "NaN")

ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def parse_timestamp(col: Column | str) -> Column:
    """Parse ISO date text into ``timestamp_ntz``; anything else becomes null."""
    if isinstance(col, str):
        s = "CAST(`" + col.replace("`", "``") + "` AS STRING)"
        return F.expr(
            f"CASE WHEN {s} RLIKE '{ISO_TIMESTAMP_PATTERN.replace(chr(92), chr(92) * 2)}' "
            f"AND {s} NOT IN ('########', 'nan', 'NaN') THEN try_cast({s} AS TIMESTAMP_NTZ) END"
        )
    c = col
    s = c.cast("string")
    ok = s.rlike(ISO_TIMESTAMP_PATTERN) & ~s.isin(*DATE_SENTINELS)
    return F.when(ok, s.try_cast("timestamp_ntz"))


def parse_in_layout(col: Column, layout: str) -> Column:
    """Parse text that as a whole has ``layout``, made of ``yyyy MM dd HH mm ss`` and other signs.

    Every part has all its digits. Parts of the time that the layout lacks are 0; impossible dates
    and other texts become null.
    """
    pattern = re.sub(r"yyyy|MM|dd|HH|mm|ss|.", lambda m: rf"[0-9]{{{len(m[0])}}}" if len(m[0]) > 1 else rf"\Q{m[0]}\E", layout)
    part = lambda name: F.substring(col, layout.index(name) + 1, len(name)) if name in layout else F.lit("00")
    iso = F.concat(part("yyyy"), F.lit("-"), part("MM"), F.lit("-"), part("dd"), F.lit(" "), part("HH"), F.lit(":"), part("mm"), F.lit(":"), part("ss"))
    return F.when(col.rlike(rf"\A{pattern}\z"), iso.try_cast("timestamp_ntz"))
