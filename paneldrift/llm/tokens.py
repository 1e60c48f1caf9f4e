"""Tokens of each section of a text, from one encoding of the whole text.

Encoding sections apart would change tokens at their edges, so a text is encoded once. The tokens' places
in the text then decide which section each belongs to. A token that crosses a boundary goes to the section
in which it begins. A text's sections thus add up to exactly its tokens.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paneldrift.llm.quality import line_bounds
from paneldrift.llm.tables import documents
from paneldrift.llm.text import slices, spread, text_bytes
from paneldrift.session import ship_package

#: How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

_encoders: dict[int, tuple] = {}


def _encoder(ranks: bytes) -> tuple:
    """The encoder of a rank file and each token's length in bytes; made once per worker."""
    import tiktoken

    if hash(ranks) not in _encoders:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        size = np.zeros(max(table.values()) + 1, np.int64)
        size[list(table.values())] = [len(x) for x in table]
        _encoders[hash(ranks)] = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), size
    return _encoders[hash(ranks)]


def attribute(token_begins: np.ndarray, section_begins: np.ndarray) -> np.ndarray:
    """Number of tokens that begin in each section; sections are laid end to end, both ascending."""
    return np.diff(np.append(np.searchsorted(token_begins, section_begins), len(token_begins)))


def section_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, section (a line, from 0), start, end (in characters, the line break included) and n_tokens.

    ``vocabulary`` is the path of a rank file on Spark's driver. A null or empty text has one empty section.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def count(batches):
        encoder, size = _encoder(ranks.value)
        for batch in batches:
            for part in slices(batch):
                data, starts = text_bytes(part.column("text"))
                begin, _, lines = line_bounds(data, starts)
                begins, tokens = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    own = size[encoder.encode_ordinary(text)] if text else np.zeros(0, np.int64)
                    begins.append(np.cumsum(own) - own)
                    tokens.append(attribute(begins[-1], begin[lines[i] : lines[i + 1]] - starts[i]))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                text, section = spread(np.diff(lines))
                first = characters[starts[:-1]][text]
                end = np.append(begin[1:], len(data))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array(section, pa.int32()), pa.array(characters[begin] - first),
                     pa.array(characters[end] - first), pa.array(np.concatenate(tokens))],
                    ["doc_id", "section", "start", "end", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, section int, start bigint, end bigint, n_tokens bigint")


def document_section_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document; the vocabulary is that in the folder TOKENIZER_DIR unless named."""
    return section_tokens(documents(spark, tables_dir), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
