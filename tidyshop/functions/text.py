"""Text repair for UTF-8 Portuguese text that was decoded as Latin-1.

The repair is a fixed, ordered list of literal replacements applied to the whole
value. Order matters: the bare ``'Ã'`` rule comes eighth, so the four rules after it
never see their pattern (``'Ã¢'`` becomes ``'à¢'``). That behaviour is kept on
purpose so cleaned data matches what earlier runs of this preparation produced;
``CORRECTED_RULES`` offers the fixed order as an opt-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded sequence -> intended character, applied in this order.
# U+00AD (soft hyphen) is the Latin-1 reading of the second byte of 'í'.
REPAIR_RULES: tuple[tuple[str, str], ...] = (
    ("Ã£", "ã"),  # Ã£ -> ã
    ("Ã¡", "á"),  # Ã¡ -> á
    ("Ã©", "é"),  # Ã© -> é
    ("Ã\u00ad", "í"),  # Ã + soft hyphen (U+00AD) -> í
    ("Ã³", "ó"),  # Ã³ -> ó
    ("Ãº", "ú"),  # Ãº -> ú
    ("Ã§", "ç"),  # Ã§ -> ç
    ("Ã", "à"),  # Ã -> à
    ("Ã¢", "â"),  # Ã¢ -> â
    ("Ãª", "ê"),  # Ãª -> ê
    ("Ã´", "ô"),  # Ã´ -> ô
    ("Ã¼", "ü"),  # Ã¼ -> ü
)

# Opt-in correction: every two-character rule first, and 'à' only from 'Ã' followed
# by a no-break space (the Latin-1 reading of its second byte).
CORRECTED_RULES: tuple[tuple[str, str], ...] = tuple(
    r for r in REPAIR_RULES if len(r[0]) == 2
) + (("Ã ", "à"),)

# Characters that the bare 'Ã' rule turns into 'à' + char instead of their letter.
MASKED_SECOND_CHARS: tuple[str, ...] = ("¢", "ª", "´", "¼")


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def repair_sql(expr: str, rules: tuple[tuple[str, str], ...] = REPAIR_RULES) -> str:
    """SQL text applying the ordered replacement rules to ``expr``."""
    out = f"CAST({expr} AS STRING)"
    for old, new in rules:
        out = f"replace({out}, {_sql_str(old)}, {_sql_str(new)})"
    return out


def repair_text(col: Column | str, rules: tuple[tuple[str, str], ...] = REPAIR_RULES) -> Column:
    """Apply the ordered replacement rules to a string column; null stays null."""
    if isinstance(col, str):
        return F.expr(repair_sql("`" + col.replace("`", "``") + "`", rules))
    out = col.cast("string")
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


# Leading/trailing white space in the Unicode sense, plus the ASCII separators
# U+001C..U+001F that Python's str.strip also removes.
_OUTER_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_all_whitespace(col: Column | str) -> Column:
    """Strip all leading and trailing white space (tabs, line breaks, no-break spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")
