"""Text predicates used by cleaning and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither Unicode White_Space nor one of the separators U+001C..U+001F.
# (?U) makes \s follow the Unicode White_Space property (tab, newline, U+00A0, U+3000, ...).
_VISIBLE = r"(?U)[^\s\x{1c}-\x{1f}]"

# Well-formed email: no white space, one @, a non-empty local part, then two or more
# non-empty dot-separated labels.
_EMAIL = r"^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+\z"

# Leading and trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def has_visible_text(col) -> Column:
    """True when the text contains at least one character that is not white space."""
    return _col(col).rlike(_VISIBLE)


def is_well_formed_email(col) -> Column:
    """True when the text is a well-formed address; null for null input."""
    return F.regexp_like(_col(col), F.lit("(?U)" + _EMAIL))


def normalize_email(col) -> Column:
    """Email with edge white space removed and lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(_col(col), _EDGE_SPACE, ""))
