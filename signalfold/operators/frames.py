"""Small DataFrame helpers shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (a null model is a group of its own)."""
    keys = list(keys)
    r = right.select(*[right[k].alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    if cond is None:
        raise ValueError("a join needs at least one key")
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def rows_to_columns(df: DataFrame, keys: Sequence[str], name: str, value: str, names: Sequence[str], agg: str = "sum",
                    fill=0) -> DataFrame:
    """Category rows → one column per listed category (``groupBy(keys).pivot(name, names)``).

    Naming the categories keeps the pivot to one aggregation (no pass to discover them); absent
    combinations get ``fill``.
    """
    from pyspark.sql import functions as F

    out = df.groupBy(*keys).pivot(name, list(names)).agg(getattr(F, agg)(value))
    return out.fillna(fill, subset=list(names)) if fill is not None else out


def running_total(df: DataFrame, value: str, order: str, out: str = "running_total") -> DataFrame:
    """``SUM(value) OVER (ORDER BY order)`` with the default frame (peers share the total).

    Meant for rows already aggregated to one per ``order`` value (one per time window), so the single
    ordered pass it needs is as long as the time range, not the data.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def ratio(num, den, scale: float = 1.0, digits: int | None = None, floor_one: bool = True):
    """``scale · num / max(den, 1)`` (or a null-safe division when ``floor_one`` is off), optionally rounded."""
    from pyspark.sql import functions as F

    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.lit(float(scale)) * n / F.greatest(d, F.lit(1)) if floor_one else F.try_divide(F.lit(float(scale)) * n, d)
    return F.round(r, digits) if digits is not None else r
