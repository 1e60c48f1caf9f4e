"""Closed-form p-values as column expressions.

* ``ks_pvalue`` - two-sided two-sample Kolmogorov-Smirnov p-value from the Kolmogorov series at
  the effective size ``n = round(n1 * n2 / (n1 + n2))``, with the finite-sample shift of Vrbik
  (2018): ``L = z + 1 / (6 sqrt n) + (z - 1) / (4 n)``, ``z = sqrt(n) D``;
  ``p = 1`` if ``L < 0.2``, else ``2 * sum_{k=1..100} (-1)^(k-1) exp(-2 k^2 L^2)`` clamped to [0, 1].
* ``pearson_pvalue`` - two-sided p-value of a Pearson r under Student's t with ``n - 2`` degrees of
  freedom, by the finite series for the t distribution (Abramowitz and Stegun 26.7.3-4).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KS_SERIES_TERMS = 100


def ks_pvalue(d: Column, n1: Column, n2: Column) -> Column:
    n = F.round(n1.cast("double") * n2.cast("double") / (n1 + n2).cast("double"))
    z = F.sqrt(n) * d
    lam = z + F.lit(1.0) / (F.lit(6.0) * F.sqrt(n)) + (z - F.lit(1.0)) / (F.lit(4.0) * n)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(KS_SERIES_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * (k * k).cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def pearson_pvalue(r: Column, n: Column) -> Column:
    """NULL when ``r`` is NULL or ``n < 3``."""
    s = F.abs(r)
    c2 = F.greatest(F.lit(1.0) - r * r, F.lit(0.0))
    c = F.sqrt(c2)
    nu = (n - 2).cast("int")
    # Odd nu: 1 - (2/pi) (asin(s) + s (c + (2/3) c^3 + (2.4)/(3.5) c^5 + ... up to c^(nu-2))).
    # Even nu: 1 - s (1 + (1/2) c^2 + (1.3)/(2.4) c^4 + ... up to c^(nu-2)).
    odd_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest((nu - 1) / 2, F.lit(0)).cast("int")),
        F.struct(F.lit(0.0).alias("sum"), c.alias("term")),
        lambda acc, k: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * c2 * (2 * k).cast("double") / (2 * k + 1).cast("double")).alias("term"),
        ),
    )
    odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (
        F.asin(s) + F.when(nu > 1, s * odd_terms["sum"]).otherwise(F.lit(0.0))
    )
    even_terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(nu / 2, F.lit(0)).cast("int")),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda acc, k: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * c2 * (2 * k - 1).cast("double") / (2 * k).cast("double")).alias("term"),
        ),
    )
    even = F.lit(1.0) - s * even_terms["sum"]
    p = F.when(nu % 2 == 1, odd).otherwise(even)
    return F.when(r.isNotNull() & (n >= 3), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
