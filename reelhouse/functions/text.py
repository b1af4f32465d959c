"""String column helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: the Unicode White_Space set plus the
# four ASCII information separators (U+001C..U+001F).
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_TRIM_PATTERN = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# Case- and accent-insensitive collation used wherever stored text is compared.
STORE_COLLATION = "UNICODE_CI_AI"


def utrim(col: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` removes only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def store_key(col: Column | str) -> Column:
    """The value as the store compares it: ignoring case and accents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, STORE_COLLATION)
