"""The frames of ``functions.windows`` over one entity's values in time order, as whole arrays.

A missing value is NaN, and so is a result without a full frame. Values are added in the order in which Spark
adds them, so that both forms agree to the last digit.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np

from paneldrift.functions.windows import pieces


def lagged(x: np.ndarray, rows: int, missing: float = np.nan) -> np.ndarray:
    """The value ``rows`` rows earlier."""
    return np.concatenate([np.full(rows, missing), x])[: len(x)]


def full_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean over ``full(n)``, from the means of its pieces."""
    rows, count = pieces(n)
    short = reduce(add, [lagged(x, i) for i in reversed(range(rows))]) / rows
    return reduce(add, [lagged(short, i * rows) for i in range(count)]) / count


def full_std(x: np.ndarray, n: int) -> np.ndarray:
    """Sample standard deviation over ``full(n)``, merged from the moments of its pieces."""
    rows, count = pieces(n)
    mean, squares = np.zeros(len(x)), np.zeros(len(x))
    for i in range(rows):
        apart = lagged(x, rows - 1 - i) - mean
        step = apart / (i + 1)
        mean, squares = mean + step, squares + apart * (apart - step)
    # The means of whole pieces, as ``full_mean`` has them.
    mean = reduce(add, [lagged(x, i) for i in reversed(range(rows))]) / rows
    apart = [lagged(mean, i * rows) - mean for i in range(1, count)] or [mean * 0.0]
    total = reduce(add, apart)
    squares = reduce(add, [lagged(squares / rows, i * rows) for i in range(count)]) + reduce(add, [d * d for d in apart]) - total * total / count
    return np.sqrt(np.where(squares < 0, 0.0, squares * rows / (n - 1)))


def trail_max(x: np.ndarray, n: int) -> np.ndarray:
    """Greatest value over ``trail(n)``."""
    return reduce(np.maximum, [lagged(x, i, -np.inf) for i in range(n + 1)])


def trail_mean(x: np.ndarray, n: int) -> np.ndarray:
    """Mean over ``trail(n)``."""
    return reduce(add, [lagged(x, i, 0.0) for i in reversed(range(n + 1))]) / np.minimum(np.arange(1, len(x) + 1), n + 1)


def ratio(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x / y``; missing where ``y`` is zero."""
    return x / np.where(y == 0, np.nan, y)


def change_ratio(x: np.ndarray, lag: int = 1) -> np.ndarray:
    """``x / x[lag rows earlier] - 1``; missing on a missing or zero divisor."""
    return ratio(x, lagged(x, lag)) - 1.0
