"""Removal of passages that stand elsewhere in the corpus too, by comparing blocks cut by content.

Every document is compared with all of them.  Blocks are cut by content: every window of
``WINDOW`` words has an anchor, the leftmost of its runs of ``ANCHOR`` words whose hash is lowest, and
neighbouring windows with one anchor form a block.  Equal passages are cut alike wherever they stand.
The index of blocks holds for each anchor how often it occurs and whether all its blocks are equal.

Each block of a document is then looked up by its anchor.  If all blocks of an anchor are equal, they
match whole.  If they differ, for instance at the ends of a copied passage, their single windows are
counted and compared.  So each window of the corpus is judged exactly, while only windows of differing
blocks are ever written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import WordHashes, documents, row_key, run_hashes, staged

WINDOW = 35
ANCHOR = 8
_PLACE = np.uint64((1 << 28) - 1)


def blocks(hashes: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, anchor hash and block hash of each block of a text given by its words' hashes."""
    windows = run_hashes(hashes, window)
    if not len(windows):
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, width, span = run_hashes(hashes, anchor), window - anchor + 1, 1
    # The lowest hash of each stretch and its place, both in one number.
    lowest = (runs & ~_PLACE) | np.arange(len(runs), dtype=np.uint64)
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[: len(windows)], lowest[width - span : width - span + len(windows)])
    places = (lowest & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return starts.astype(np.int32), runs[places[starts]].view(np.int64), np.add.reduceat(windows, starts).view(np.int64)


def _hex(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, kind), *parts])))


def parsed(docs: DataFrame) -> DataFrame:
    """key, doc_id, n_words, the checksum of all words, and the blocks of each row."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, sums, starts, anchors, names = [], [], [], [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                sums.append(_hex(words))
                for into, part in zip((starts, anchors, names), blocks(hashes.of(words)), strict=True):
                    into.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["doc_id"], pa.array(counts, pa.int64()), pa.array(sums, pa.string()),
                 _lists(starts, np.int32), _lists(anchors, np.int64), _lists(names, np.int64)],
                ["key", "doc_id", "n_words", "all_sha256", "starts", "anchors", "blocks"])

    return docs.select(row_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        parse, "key struct<id:long,text_hash:long>, doc_id long, n_words long, all_sha256 string, "
               "starts array<int>, anchors array<long>, blocks array<long>")


def factors(texts: DataFrame) -> DataFrame:
    """The blocks of each document that the index knows from elsewhere: key, and for each such block
    its first window, the first window after it, and whether it matches only in part."""
    ends = F.concat(F.slice("starts", 2, 1 << 30), F.array((F.col("n_words") - (WINDOW - 1)).cast("int")))
    cut = texts.where(F.size("starts") > 0).select(
        "key", F.explode(F.arrays_zip("starts", ends.alias("ends"), "anchors", "blocks")).alias("b")).select(
        "key", F.col("b.starts").alias("start"), F.col("b.ends").alias("end"), F.col("b.anchors").alias("anchor"), F.col("b.blocks").alias("block"))
    index = cut.groupBy("anchor").agg(F.count("*").alias("found"), F.min("block").alias("low"), F.max("block").alias("high")).where("found > 1")
    return (cut.drop("block").join(index.select("anchor", (F.col("low") != F.col("high")).alias("partly")), "anchor")
            .groupBy("key").agg(F.collect_list(F.struct("start", "end", "partly")).alias("factors")))


def boundary_windows(flagged: DataFrame) -> DataFrame:
    """key, start and hash of each window in blocks that match only in part."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, starts, names = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for i, (text, spans) in enumerate(zip(batch["text"], batch["factors"], strict=True)):
                inside = [np.arange(s["start"], s["end"], dtype=np.int32) for s in spans.as_py() if s["partly"]]
                if inside:
                    at = np.unique(np.concatenate(inside))
                    rows += [i] * len(at)
                    starts.append(at)
                    names.append(run_hashes(hashes.of(text.as_py().split()), WINDOW)[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(rows, pa.int32())), pa.array(np.concatenate(starts)), pa.array(np.concatenate(names))],
                ["key", "start", "window"])

    return flagged.select("key", "text", "factors").mapInArrow(spell, "key struct<id:long,text_hash:long>, start int, window long")


def without_spans(flagged: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept_text of documents with duplicate windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, more in zip(batch["text"], batch["factors"], batch["repeated"], strict=True):
                words = text.as_py().split()
                change = np.zeros(len(words) + 1, np.int64)
                ranges = [(s["start"], s["end"]) for s in spans.as_py() if not s["partly"]] + [(s, s + 1) for s in more.as_py() or ()]
                for start, end in ranges:
                    change[start] += 1
                    change[end + WINDOW - 1] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), _hex(kept), b" ".join(kept)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return flagged.select("doc_id", "text", "factors", "repeated").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text binary").withColumn(
        "kept_text", F.col("kept_text").cast("string"))


def _judged(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that are left whole, and those that have duplicate blocks, with their spans."""
    texts = staged(parsed(docs), "parsed")
    found = staged(factors(texts), "factors")
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    flagged = staged(rows.join(found, "key"), "flagged")
    windows = staged(boundary_windows(flagged), "windows")
    often = windows.groupBy("window").agg(F.count("*").alias("found")).where("found > 1").select("window")
    repeated = windows.join(often, "window").groupBy("key").agg(F.collect_set("start").alias("repeated"))
    whole = texts.join(found.select("key"), "key", "left_anti")
    return whole, flagged.join(repeated, "key", "left")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 for each row of ``docs``.

    A word goes if a window of WINDOW words around it also starts anywhere else, in the same document
    or another.  Windows are judged on the texts as given.  A null text has no words; rows that are
    repeated count as standing elsewhere, so all their windows go.
    """
    whole, flagged = _judged(docs)
    return whole.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("all_sha256").alias("kept_sha256")).unionByName(
        without_spans(flagged).drop("kept_text"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages found elsewhere, and a checksum of the rest."""
    return repeated_passages(documents(spark, data_dir))
