"""The equal-width bin rule shared by histograms, PSI and point scoring.

Edges are ``e_i = lo + i * (hi - lo) / bins`` for ``i = 0 .. bins`` with the last exactly ``hi``.
Bins are ``[e_i, e_i+1)`` except the last, which is closed. For ``lo <= x <= hi`` the 0-based bin
is the number of inner edges ``e_1 .. e_bins-1`` that are ``<= x``; when ``lo = hi`` everything
lands in the last bin. ``width_bucket`` differs at the top edge and on rounding, so the rule is
spelled out as a sum of comparisons that stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge(lo: Column, hi: Column, i: int, bins: int) -> Column:
    """Edge ``i`` of ``bins`` equal-width bins over ``[lo, hi]``; the last edge is ``hi``."""
    if i == bins:
        return hi
    return F.lit(float(i)) * ((hi - lo) / F.lit(float(bins))) + lo


def bin_index_by_edges(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``x`` (within ``[lo, hi]``): the count of inner edges ``<= x``."""
    count = F.lit(0)
    for i in range(1, bins):
        count = count + F.when(edge(lo, hi, i, bins) <= x, 1).otherwise(0)
    return F.when(lo == hi, F.lit(bins - 1)).otherwise(count).cast("int")


def _edge_at(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    return i.cast("double") * ((hi - lo) / F.lit(float(bins))) + lo


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``x`` (within ``[lo, hi]``) by the rule above, in constant work.

    ``floor((x - lo) / width)`` is within one of the edge count; comparing ``x`` with the edges on
    either side of that estimate turns it into the exact count of inner edges ``<= x``. The estimate is a
    term of its own outside any condition, so that generated code computes it once.
    """
    width = (hi - lo) / F.lit(float(bins))
    near = F.least(F.greatest(F.floor(F.try_divide(x - lo, width)), F.lit(0)), F.lit(bins - 1))
    est = F.when(lo == hi, F.lit(bins - 1)).otherwise(near).cast("int")
    up = (est < bins - 1) & (_edge_at(lo, hi, est + 1, bins) <= x)
    down = (est > 0) & (lo < hi) & (_edge_at(lo, hi, est, bins) > x)
    return est + up.cast("int") - down.cast("int")


def in_range(x: Column, lo: Column, hi: Column) -> Column:
    return (x >= lo) & (x <= hi)
