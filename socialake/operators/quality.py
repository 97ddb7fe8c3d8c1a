"""Generic row filters and column shaping used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from socialake.functions.text import has_visible_text


def present(df: DataFrame, col: str) -> Column:
    """True when a column holds a value; NaN counts as missing for floating columns."""
    dtype = df.schema[col].dataType
    check = F.col(col).isNotNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        check = check & ~F.isnan(F.col(col))
    return check


def all_present(df: DataFrame, cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(df, c)
    return cond


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN)."""
    return df.where(all_present(df, cols))


def non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is only white space; kept text is not trimmed."""
    return df.where(has_visible_text(col))


def allowed_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Case-sensitive whitelist."""
    return df.where(F.col(col).isin(list(values)))


def not_after(df: DataFrame, col: str, as_of: Column) -> DataFrame:
    """Keep timestamps at or before ``as_of``; null timestamps drop."""
    return df.where(F.col(col) <= as_of)


def keep_lowest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order_col`` (whole row kept, ties by row value).

    One aggregation with map-side partial minima: a key that holds a large share of the
    rows is reduced inside each input partition before the shuffle, so no task receives
    the whole group.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(F.col(order_col).alias("_order"), F.struct(*[F.col(c) for c in others]).alias("_row")))
    reduced = df.groupBy(*keys).agg(best.alias("_best"))
    return reduced.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def keep_latest(df: DataFrame, keys: list[str], order_cols: list[Column]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_cols`` (then by the whole row)."""
    others = [c for c in df.columns if c not in keys]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    best = F.max(F.struct(*fields, F.struct(*[F.col(c) for c in others]).alias("_row")))
    reduced = df.groupBy(*keys).agg(best.alias("_best"))
    return reduced.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others]).select(*df.columns)


def conform(df: DataFrame, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Select, rename, order and cast columns to a target schema in one projection."""
    rename = rename or {}
    inverse = {target: source for source, target in rename.items()}
    return df.select(*[F.col(inverse.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def fill_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Replace nulls with default values (works for intervals, unlike ``fillna``)."""
    return df.select(*[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c) for c in df.columns])
