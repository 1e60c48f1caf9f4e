import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids 0, 1, ...; the extra columns bear names that operators use themselves."""

    def make(texts, ids=None, sources=None, langs=None):
        n = len(texts)
        ids, sources, langs = ids or list(range(n)), sources or ["a"] * n, langs or ["en"] * n
        rows = [(i, t, lang, s, len(t or ""), 7, "x") for i, t, lang, s in zip(ids, texts, langs, sources)]
        return spark.createDataFrame(rows, COLUMNS + ", score int, line string").repartition(3)

    return make


def prose(seed, words=120, per_line=12):
    """Made-up words that no other seed gives."""
    letters = str.maketrans("0123456789", "abcdefghij")
    w = [f"w{seed}x{(i * 7919 + seed) % 1009}".translate(letters) for i in range(words)]
    return "\n".join(" ".join(w[i : i + per_line]) for i in range(0, words, per_line))


#: Odd texts that every operator must take.
ODD = [None, "", " \n\t\n", "one", "naïve café 日本語 ﬁ 🙂", "x" * 300_000, "a b c d e f " * 20_000, "\n" * 5000]
