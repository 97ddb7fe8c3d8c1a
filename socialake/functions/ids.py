"""Deterministic text ids that link relational integer ids to event-table keys.

Event tables key users, notifications and groups by the name-based UUID (version 5, SHA-1)
of ``"<prefix>-<integer id>"`` in one fixed namespace. The UUID is computed with Spark's
``sha1`` so a whole id column converts without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace UUID of the entity ids used by the event tables.
ENTITY_NAMESPACE = "f47ac10b-58cc-4372-a567-0e02b2c3d479"

_UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def entity_uuid(prefix: str, id_col, namespace: str = ENTITY_NAMESPACE) -> Column:
    """Lower-case UUID v5 of ``'<prefix>-<id>'``; null when the id is null.

    The id is rendered in plain decimal (``cast(bigint as string)``).
    """
    ns_hex = namespace.replace("-", "").lower()
    name = F.concat(F.lit(prefix + "-"), _col(id_col).cast("bigint").cast("string"))
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(name, "UTF-8")))
    # Version nibble becomes 5; the variant nibble keeps its two low bits under the 10xx prefix.
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-5"),
        F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )


def is_uuid(col) -> Column:
    """True when the text is 8-4-4-4-12 hexadecimal digits with hyphens (any case); false for null."""
    return F.coalesce(_col(col).rlike(_UUID_PATTERN), F.lit(False))
