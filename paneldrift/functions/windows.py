"""Row-frame conventions of the feature build.

Two frame kinds are used, both over rows of one entity in time order:

* ``full(n)``  - this row and the ``n - 1`` before it; the result is NULL unless the frame holds
  ``n`` non-null values (a warm-up guard);
* ``trail(n)`` - this row and the ``n`` before it (``n + 1`` rows), partial frames accepted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(key: str | list[str] = "ticker", time: str = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(time)


def full_frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def trail_frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-n, Window.currentRow)


def pieces(n: int) -> tuple[int, int]:
    """Rows per piece and pieces per frame of ``n`` rows, as even as its divisors allow."""
    rows = next(r for r in range(max(1, round(n**0.5)), n + 1) if n % r == 0)
    return rows, n // rows


def with_full_frames(df: DataFrame, w: WindowSpec, frames: dict[str, tuple[str, str, int]]) -> DataFrame:
    """Add columns ``{name: (statistic, column, n)}`` over ``full(n)``; statistics are ``mean`` and ``std`` (sample).

    A frame is cut into equal pieces, each a short frame that ends some rows earlier. The moments (mean and
    squared deviation) of every row's piece are computed once, and those of a whole frame merged from the
    rows where its pieces end. That is about 2 * sqrt(n) steps a row in place of n, and nothing outside the
    frame takes part, as it would in differences of running sums, which never recover from a misprinted value.
    """
    kinds = {(col, n): f"_{col}_{n}" for _, col, n in frames.values()}
    short = {}
    for (col, n), name in kinds.items():
        rows = full_frame(w, pieces(n)[0])
        whole = F.count(F.col(col)).over(rows) == pieces(n)[0]
        short[f"{name}_mean"] = F.when(whole, F.avg(F.col(col)).over(rows))
        if ("std", col, n) in frames.values():
            short[f"{name}_var"] = F.when(whole, F.var_pop(F.col(col)).over(rows))
    df = df.withColumns(short)
    df = df.withColumns({f"{name}{i}": F.lag(name, i * pieces(n)[0]).over(w)
                         for (col, n), k in kinds.items() for name in (f"{k}_mean", f"{k}_var") if name in short
                         for i in range(1, pieces(n)[1])})

    def merged(statistic: str, col: str, n: int) -> Column:
        (rows, count), name = pieces(n), kinds[col, n]
        of = lambda kind: [F.col(f"{name}_{kind}{i or ''}") for i in range(count)]
        if statistic == "mean":
            return reduce(add, of("mean")) / float(count)
        # Means are taken relative to that of the last piece, so that squares lose no digits.
        apart = [m - F.col(f"{name}_mean") for m in of("mean")[1:]] or [F.col(f"{name}_mean") * 0.0]
        total = reduce(add, apart)
        squares = reduce(add, of("var")) + reduce(add, [d * d for d in apart]) - total * total / float(count)
        return F.sqrt(F.when(squares < 0, 0.0).otherwise(squares * float(rows) / float(n - 1)))

    kept = [c for c in df.columns if not any(c.startswith(f"{k}_") for k in kinds.values())]
    return df.select(*kept, *[merged(*frame).alias(name) for name, frame in frames.items()])


def trail(agg: Callable[[Column], Column], col: str, w: WindowSpec, n: int) -> Column:
    """``agg(col)`` over ``trail(n)``, partial frames counted."""
    return agg(F.col(col)).over(trail_frame(w, n))


def change_ratio(col: str, w: WindowSpec, lag: int = 1) -> Column:
    """``x / x[lag rows earlier] - 1``; NULL on missing or zero divisor."""
    return F.try_divide(F.col(col), F.lag(col, lag).over(w)) - F.lit(1.0)
