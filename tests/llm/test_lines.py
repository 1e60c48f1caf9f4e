import numpy as np
import pytest

from paneldrift.llm import lines as line_module
from paneldrift.llm.lines import drop_repeated_lines, line_dedup, parse_leaf, repeated_lines

from .conftest import ODD, prose


def test_places_that_differ_become_variable():
    lines = [x.split() for x in ("sent by anna on monday to all", "sent by otto on monday to all", "one two three four five six seven")]
    assert parse_leaf(lines) == ["sent by <*> on monday to all"] * 2 + ["one two three four five six seven"]


def test_recurring_templates_go_but_for_the_first(make_docs):
    notes = [f"Printed on page {i} of the annual report" for i in range(12)]
    docs = make_docs([f"{prose(i)}\n{note}" for i, note in enumerate(notes)] + ["Printed on page 77 of the annual report", *ODD])
    found = {(r.doc_id, r.line) for r in repeated_lines(docs).collect()}
    assert found == {(i, 10) for i in range(1, 12)} | {(12, 0)}
    kept = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert kept[0].text.endswith("page 0 of the annual report") and kept[5].text == prose(5)
    assert 12 not in kept and len(kept) == 12 + len(ODD)
    assert kept[5].score == 7 and kept[5].line == "x"
    assert kept[13].text is None and kept[14].text == ""


@pytest.mark.parametrize("part", [3, 40])
def test_parts_of_a_leaf_give_the_same_lines(make_docs, monkeypatch, part):
    """One leaf holds three notices with a name in different places among many lines that occur once."""
    rng = np.random.default_rng(3)
    name = lambda: "".join(rng.choice(list("abcdefgh"), 8))
    notices = ["this copy was {} to you by the press office", "this copy was made for {} at the request of", "this copy was sent out by our agent in {}"]
    texts = []
    for i in range(36):
        own = " ".join(["this copy was", *(name() for _ in range(7))])
        texts.append(f"{own}\n{notices[i % 3].format(name())}")
    docs = make_docs(texts)
    expected = {(i, 1) for i in range(3, 36)}
    assert {(r.doc_id, r.line) for r in repeated_lines(docs).collect()} == expected
    monkeypatch.setattr(line_module, "PART_LINES", part)
    assert {(r.doc_id, r.line) for r in repeated_lines(docs).collect()} == expected


def test_rare_lines_and_repeats_within_a_document_stay(make_docs):
    docs = make_docs(["the same line here again\n" * 50, *[f"shared by nine documents only\n{prose(i)}" for i in range(9)]])
    assert repeated_lines(docs).count() == 0
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_only_if_equal(make_docs):
    docs = make_docs([f"All rights reserved.\nPage {i}\n{prose(i)}\n12 of 40" for i in range(10)])
    assert {(r.doc_id, r.line) for r in repeated_lines(docs).collect()} == {(i, line) for i in range(1, 10) for line in (0, 12)}


def test_report_has_every_document(spark, small):
    rows = line_dedup(spark, small)
    assert rows.count() == spark.read.parquet(f"{small}/documents.parquet").count()
