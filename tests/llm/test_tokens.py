import os

import numpy as np

from paneldrift.llm.tokens import VOCABULARY, _encoder, attribute, section_tokens

from .conftest import ODD, prose


def test_a_token_across_a_boundary_goes_where_it_begins():
    assert attribute(np.array([0, 3, 7]), np.array([0, 5, 6])).tolist() == [2, 0, 1]


def test_sections_add_up_to_the_whole_text(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        encoder = _encoder(file.read())[0]
    texts = [prose(1), "a\n\n\nb", *(t for t in ODD if not t or len(t) < 250_000)]
    rows = section_tokens(make_docs(texts), path).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(encoder.encode_ordinary(text or ""))
        assert [(text or "")[r.start : r.end] for r in own] == ((text or "").splitlines(keepends=True) + [""] * (not text or text.endswith("\n")))
    assert section_tokens(make_docs(["a"]).limit(0), path).count() == 0
