"""Removal of boilerplate lines that recur across documents, found with a tree of line templates.

Lines are parsed as log messages are: by their number of words and their leading words, down to leaves
of a fixed depth. In a leaf, lines that agree in most places share a template whose other places are
variable ("Page <*> of <*> printed for <*>"). A template found in many documents is boilerplate: the
document with the smallest doc_id keeps its lines, all others lose them.

Words with a digit count as equal from the start, except in short lines, which have no variable places. Lines
that are then equal are merged before any leaf is gathered, so a very frequent line is one row there.

A leaf with many different lines is parsed in parts, and so are the templates found in it, turn by turn. Each
turn puts templates together that have the same words in another section of the line, so lines with one
variable field meet wherever that field is. Once a leaf's templates fit one part, all of them meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneldrift.llm.quality import line_bounds
from paneldrift.llm.tables import documents, written
from paneldrift.llm.text import SPACED, mix, sequence_hashes, signed, slices, spread, text_bytes, word_hashes
from paneldrift.session import ship_package

#: A template in at least so many documents is boilerplate.
MIN_DOCUMENTS = 10
#: Lines with fewer words without a digit are too general for a template; only equal ones count as the same.
MIN_WORDS = 4
#: Leading words that decide the leaf, after the number of words.
DEPTH = 3
#: Share of places in which a line must agree with a template to join it.
AGREEMENT = 0.7
#: Different lines of a leaf that are parsed together.
PART_LINES = 2000
#: Sections of a line, after its leading words, by which the templates of a large leaf are put together.
SECTIONS = 4

#: A place in which the lines of a template differ; it agrees with no word.
VARIABLE = "<*>"
#: A word with a digit; all of these agree.
NUMBER = "<#>"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def line_keys(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every line with words: its text's index, number, leaf, own hash, and bounds in bytes.

    Letters A to Z count as lower case, and all words with a digit as equal. A short line keeps its digits and is
    a leaf of its own.
    """
    data, starts = text_bytes(column)
    begin, end, lines = line_bounds(data, starts)
    words, _, at = word_hashes(data, starts, SPACED)
    fixed = np.zeros(len(at) + 1, np.int64)
    if len(at):
        digits = np.add.reduceat((data >= 48) & (data < 58), at, dtype=np.int32)
        fixed[1:] = np.cumsum(digits == 0)
    text, number = spread(np.diff(lines))
    left, right = np.searchsorted(at, begin), np.searchsorted(at, end)
    full = right > left
    text, number, begin, end, left, right = (x[full] for x in (text, number, begin, end, left, right))
    long = fixed[right] - fixed[left] >= MIN_WORDS
    words[(np.diff(fixed) == 0) & np.repeat(long, right - left)] = 1
    key = sequence_hashes(words, left, right)
    lead = (right - left).astype(np.uint64)
    for i in range(DEPTH):
        lead = mix(lead) + words[np.minimum(left + i, right - 1)]
    return text, number, np.where(long, mix(lead), key), key, begin, end


def document_lines(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """doc_id, line (its number), leaf and line_key of every line with words; its text if asked for."""
    ship_package(docs.sparkSession)

    def parsed(batches):
        for batch in batches:
            for part in slices(batch):
                column = part.column("text")
                text, number, leaf, key, begin, end = line_keys(column)
                arrays = [part.column("doc_id").take(pa.array(text)), pa.array(number, pa.int32()), pa.array(signed(leaf)), pa.array(signed(key))]
                if with_text:
                    data = text_bytes(column)[0].tobytes()
                    arrays.append(pa.array([data[a:b].decode() for a, b in zip(begin, end)], pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "line", "leaf", "line_key", "content"][: len(arrays)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, line int, leaf bigint, line_key bigint" + ", content string" * with_text
    return docs.select("doc_id", "text").mapInArrow(parsed, schema)


def line_words(content: str) -> list[str]:
    words = re.findall(r"[^ \t-\r]+", content.translate(_LOWER))
    fixed = [NUMBER if re.search("[0-9]", w) else w for w in words]
    return fixed if len(fixed) - fixed.count(NUMBER) >= MIN_WORDS else words


def parse_leaf(lines: list[list[str]]) -> list[str]:
    """The template of each line of one leaf, all of the same number of words.

    A line joins the template that it agrees with in most places, if they are enough, and makes the
    places variable in which they differ; otherwise it begins a template. Lines may be templates themselves.
    """
    if len(lines) == 1:
        return [" ".join(lines[0])]
    words = np.array(lines)
    codes = np.unique(words, return_inverse=True)[1].reshape(words.shape)
    codes[words == VARIABLE] = -2
    templates, count, joined = np.empty_like(codes), 0, np.empty(len(lines), int)
    for i, line in enumerate(codes):
        same = (templates[:count] == line).mean(1)
        best = int(same.argmax()) if count else 0
        if count and same[best] >= AGREEMENT:
            templates[best][templates[best] != line] = -1
        else:
            best, count = count, count + 1
            templates[best] = line
        joined[i] = best
    first = np.unique(joined, return_index=True)[1]
    text = [" ".join(VARIABLE if c < 0 else w for c, w in zip(templates[t], words[i])) for t, i in enumerate(first)]
    return [text[t] for t in joined]


def _parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of lines that arrive sorted by part."""
    part, keys, lines = None, [], []

    def parsed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(parse_leaf(lines), pa.string())], ["line_key", "template"])

    for batch in batches:
        for of, key, content in zip(*(batch.column(c).to_pylist() for c in ("part", "line_key", "content"))):
            if of != part and keys:
                yield parsed()
                keys, lines = [], []
            part = of
            keys.append(key)
            lines.append(line_words(content))
    if keys:
        yield parsed()


def parsed_groups(lines: DataFrame) -> DataFrame:
    """line_key and template of lines (group, line_key, content), parsed by group in parts of bounded size."""
    parts = lines.groupBy("group").agg(F.ceil(F.count("*") / PART_LINES).alias("parts"))
    return (
        lines.join(parts, "group").select(F.xxhash64("group", F.pmod("line_key", "parts")).alias("part"), "line_key", "content")
        .repartition("part").sortWithinPartitions("part", "line_key").mapInArrow(_parse_parts, "line_key bigint, template string")
    )


def merged_templates(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """``templates`` (line_key, template) of large leaves, merged across the parts in which they were found."""
    spark = lines.sparkSession
    found = written(spark, lines.select("leaf", "line_key").join(templates, "line_key"), "part-templates")
    for turn in range(SECTIONS + 1):
        different = found.select("leaf", F.xxhash64("leaf", "template").alias("line_key"), F.col("template").alias("content")).distinct()
        different = written(spark, different, "different-templates")
        words = F.split("content", " ")
        width = F.greatest(F.ceil((F.size(words) - DEPTH) / SECTIONS), F.lit(1)).cast("int")
        section = F.slice(words, DEPTH + 1 + turn * width, width)
        crowded = different.groupBy("leaf").agg((F.count("*") > PART_LINES).alias("crowded"))
        group = F.when(F.col("crowded"), F.xxhash64("leaf", section)).otherwise(F.col("leaf"))
        general = parsed_groups(different.join(crowded, "leaf").select(group.alias("group"), "line_key", "content"))
        general = general.select(F.col("line_key").alias("key"), F.col("template").alias("general"))
        found = written(spark, found.withColumn("key", F.xxhash64("leaf", "template")).join(general, "key").select(
            "leaf", "line_key", F.col("general").alias("template")), "merged-templates")
    return found.select("line_key", "template")


def line_templates(lines: DataFrame) -> DataFrame:
    """line_key and template of every different line (columns leaf, line_key, content)."""
    spark = lines.sparkSession
    distinct = written(spark, lines.groupBy("leaf", "line_key").agg(F.first("content").alias("content")), "lines")
    templates = written(spark, parsed_groups(distinct.withColumnRenamed("leaf", "group")), "templates")
    large = written(spark, distinct.groupBy("leaf").count().where(F.col("count") > PART_LINES).select("leaf"), "large-leaves")
    if not large.isEmpty():
        again = distinct.join(large, "leaf", "left_semi")
        templates = templates.join(again, "line_key", "left_anti").union(merged_templates(again, templates))
    return templates.select("line_key", F.replace("template", F.lit(NUMBER), F.lit(VARIABLE)).alias("template"))


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every line to drop: doc_id, line (from 0), template, documents that have the template.

    Lines of the smallest doc_id that has a template are not listed. Null and empty texts have no lines
    to judge; rows that share a doc_id are one document.
    """
    spark = docs.sparkSession
    slim = written(spark, document_lines(docs), "line-keys")
    # No template is more frequent than its leaf, so only lines of frequent leaves are parsed.
    leaves = written(spark, slim.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"), "leaves")
    templates = line_templates(document_lines(docs, with_text=True).join(leaves, "leaf", "left_semi"))
    found = slim.join(templates, "line_key")
    owners = (
        found.select("template", "doc_id").distinct().groupBy("template")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("owner")).where(F.col("documents") >= min_documents)
    )
    return found.join(written(spark, owners, "frequent-templates"), "template").where("doc_id != owner").select(
        "doc_id", "line", "template", "documents")


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without its repeated lines; a document that had lines and has none left goes."""
    dropped = repeated_lines(docs, min_documents).groupBy("doc_id").agg(F.collect_set("line").alias("__dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__dropped", i))
    cut = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(dropped, "doc_id", "left").withColumn("text", cut)
    return joined.where(F.col("__dropped").isNull() | (F.btrim("text") != "")).select(docs.columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its lines counted: doc_id, dropped_lines, and the text that is left.

    A document all of whose lines are boilerplate of others stays in this report with an empty text.
    """
    docs = documents(spark, tables_dir)
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size("dropped"), F.lit(0)).cast("int").alias("dropped_lines"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
