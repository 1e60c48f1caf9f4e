"""Physical-plan properties of the feature build and the streams' equivalence with batch."""

from paneldrift.operators.features import base_table, featured_table, panel_stages, structured_table
from paneldrift.operators.calendars import collect_periods, collect_regimes
from paneldrift.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_stages_pre_aggregate_then_shuffle_by_ticker_once(spark, small):
    t = {n: read_table(spark, small, n) for n in ("bars", "sectors", "regimes", "periods")}
    df = panel_stages(t["bars"], t["sectors"], collect_regimes(t["regimes"]), collect_periods(t["periods"]))
    text = plan_text(df)
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert sum("hashpartitioning(ticker#" in e and "date" not in e for e in exchanges) == 1
    assert "partial_max" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_panel_stages_take_no_window_pass_per_frame(spark, small):
    t = {n: read_table(spark, small, n) for n in ("bars", "sectors", "regimes", "periods")}
    text = plan_text(panel_stages(t["bars"], t["sectors"], collect_regimes(t["regimes"]), collect_periods(t["periods"])))
    # The one window left carries the sector forward.
    assert sum("Window [" in line for line in text.split("\n== Initial Plan ==")[0].split("\n")) == 1


def test_lazy_build_equals_materialised_build(spark, small):
    from paneldrift.plans.pipeline import build_from_dir

    t = {n: read_table(spark, small, n) for n in ("bars", "sectors", "regimes", "periods")}
    lazy = featured_table(structured_table(base_table(t["bars"], t["sectors"], t["regimes"]), t["periods"]))
    written = build_from_dir(spark, small).read(spark, "featured").select(*lazy.columns)
    assert lazy.exceptAll(written).count() == 0 and written.exceptAll(lazy).count() == 0


def test_build_ignores_row_order_and_repeats(spark, small):
    t = {n: read_table(spark, small, n) for n in ("bars", "sectors", "regimes", "periods")}
    doubled = t["bars"].unionByName(t["bars"]).orderBy("close")
    a = base_table(t["bars"], t["sectors"], t["regimes"])
    b = base_table(doubled, t["sectors"], t["regimes"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
