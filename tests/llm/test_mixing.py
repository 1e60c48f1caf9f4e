import pytest
from pyspark.sql import functions as F

from paneldrift.llm.mixing import mix_sources, source_mix, source_targets

from .conftest import ODD, prose


def test_excess_over_three_times_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100, 5), ("b", 100, 2), ("c", 1000, 1), (None, 0, 5)], "source string, source_size bigint, weight int")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == {"a": 300, "b": 300, "c": 600, None: 0}


def test_targets_are_met_and_reruns_agree(spark, medium):
    rows = source_mix(spark, medium)
    per_source = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.first("source_size").alias("of"), F.max("size").alias("longest")).collect()
    # A source of few documents can miss its target by half of its longest one.
    assert all(r.size == r.of and abs(r.taken - r.target) <= max(0.05 * r.target, r.longest / 2) for r in per_source)
    assert sum(r.target for r in per_source) == pytest.approx(sum(r.size for r in per_source))
    assert rows.where("taken > 3 * size").count() == 0
    again = source_mix(spark, medium)
    assert rows.exceptAll(again).count() == 0 == again.exceptAll(rows).count()


def test_copies_keep_their_columns(make_docs):
    texts = [prose(i) for i in range(6)] + ODD
    docs = make_docs(texts, sources=["a", "b", None] * 4 + ["", "b"])
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts and max(counts.values()) <= 3
    assert mixed.exceptAll(docs.withColumn("i", F.explode(F.array(*map(F.lit, range(3))))).drop("i")).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
