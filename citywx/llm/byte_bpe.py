"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the tokenizer's split pattern.  The distinct pieces of a batch are
merged together: pieces of like length are the padded rows of one matrix, and in every round each row
merges its leftmost pair of lowest rank and closes the gap.  Pairs are looked up in a hash table held
in numpy arrays.  Rows without a pair left are done and leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import documents


def _ranges(category: str, end: int) -> str:
    """The characters below ``end`` of a Unicode category, as ranges for a character class."""
    every = "".join(map(chr, (c for c in range(end) if not 0xD800 <= c < 0xE000)))
    return "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(rf"\p{{{category}}}+", every))


@cache
def _splitter(end: int) -> re.Pattern:
    """The split pattern of these rank files, for texts whose characters are below ``end``:
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    Spelled out for the standard library, which has no categories but matches twice as fast.
    """
    letters, numbers, spaces = (_ranges(c, end) for c in ("L", "N", "White_Space"))
    return re.compile(f"[ ]?[{letters}]++|[ ]?[{numbers}]++|'(?:[stmd]|re|ve|ll)|[ ]?[^{spaces}{letters}{numbers}]++"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def split_pieces(text: str) -> list[str]:
    plain = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
    return _splitter(0x10000 if plain else 0x110000).findall(text)


NONE = np.iinfo(np.int32).max
#: Pieces longer than this are merged alone; shorter ones share a matrix with pieces of like length.
LONG_PIECE = 256
CELLS = 2_000_000
REMEMBERED = 500_000


class PairTable:
    """Merged id of each pair of ids, in an open-addressing hash table of numpy arrays."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        waiting, slots = np.arange(len(pairs)), self._slot(pairs)
        while len(waiting):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[waiting[free]]
            placed = self.keys[slots] == pairs[waiting]
            self.merged[slots[placed]] = merged[waiting[placed]]
            waiting, slots = waiting[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids of pairs; NONE where a pair does not merge.  Negative ids are padding."""
        pairs = (left.astype(np.int64) << 32) | right
        out = np.full(pairs.shape, NONE, np.int32)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        pairs, slots = pairs.ravel()[at], self._slot(pairs.ravel()[at])
        while len(at):
            found = self.keys[slots]
            hit = found == pairs
            out.ravel()[at[hit]] = self.merged[slots[hit]]
            on = ~hit & (found != -1)
            at, pairs, slots = at[on], pairs[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out


class ByteBPE:
    """A vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        self.lengths = np.array([len(by_id.get(i, b"")) for i in range(max(by_id) + 1)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id[i] for i in sorted(by_id)), np.uint8)
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(ranks[left] << 32 | ranks[right], rank) for token, rank in ranks.items() for i in range(1, len(token))
                  if (left := token[:i]) in ranks and (right := token[i:]) in ranks]
        pairs = np.array(splits, np.int64).reshape(-1, 2)
        self.table = PairTable(pairs[:, 0], pairs[:, 1].astype(np.int32))

    @classmethod
    def from_rank_file(cls, content: bytes) -> ByteBPE:
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces of like length, as little-endian 32-bit integers."""
        width = max(map(len, pieces))
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(width) < lengths[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.table.look_up(ids[:, :-1], ids[:, 1:])
        done = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            going = best != NONE
            ended = ids[~going]
            flat, ends = ended[ended >= 0].astype("<u4").tobytes(), 4 * np.cumsum(lengths[~going])
            for row, start, end in zip(rows[~going].tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                done[row] = flat[start:end]
            ids, ranks, rows, lengths, at, best = (x[going] for x in (ids, ranks, rows, lengths, at, best))
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, at] = best
            # Close the gap behind the merged token.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            lengths = lengths - 1
            ids[np.arange(ids.shape[1]) >= lengths[:, None]] = -1
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] > at[:, None]), axis=1) if len(columns) > 1 else ranks[:, :0]
            if ranks.shape[1]:
                for near in (at - 1, at):
                    ok = (near >= 0) & (near < ranks.shape[1])
                    ranks[each[ok], near[ok]] = self.table.look_up(ids[each[ok], near[ok]], ids[each[ok], near[ok] + 1])
        return done

    def merge_long(self, piece: bytes) -> bytes:
        """The ids of one long piece, in the same form.

        A round merges all places of the lowest pair, left to right, as long as no merge brings up a
        still lower pair; the result is that of merging them one after another.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.table.look_up(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            places = np.flatnonzero(ranks == best)
            # Of overlapping places every second one merges, counted from the start of their run.
            starts = np.r_[True, np.diff(places) != 1]
            order = np.arange(len(places)) - np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))
            places = places[order % 2 == 0]
            merged = np.full(len(places), best, np.int32)
            before = np.where(places > 0, ids[places - 1], -1)
            before[1:][places[1:] - places[:-1] == 2] = best
            after = np.where(places + 2 < len(ids), ids[np.minimum(places + 2, len(ids) - 1)], -1)
            lower = np.minimum(self.table.look_up(before, merged), self.table.look_up(merged, after)) < best
            if lower.any():
                places = places[: lower.argmax() + 1]
            keep = np.ones(len(ids), bool)
            keep[places + 1] = False
            ids = ids.copy()
            ids[places] = best
            ids = ids[keep]
        return ids.astype("<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, merged in groups of like length."""
        out, buckets = {}, {}
        for piece in pieces:
            if len(piece) > LONG_PIECE:
                out[piece] = self.merge_long(piece)
            else:
                buckets.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, group in buckets.items():
            step = max(1, CELLS // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                out.update(zip(part, self.merge_rows(part), strict=True))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ids) else 0)].tobytes()

    def encode_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text.  Pieces are remembered with their ids, up to a bound."""
        known, pieces = self.known, [split_pieces(text) for text in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = {piece: piece.encode() for own in pieces for piece in set(own).difference(known)}
        found = self.encode_pieces(list(set(new.values())))
        known.update((piece, found[raw]) for piece, raw in new.items())
        for own in pieces:
            yield np.frombuffer(b"".join(map(known.__getitem__, own)), "<u4")


def _batches_of_texts(column: pa.Array, characters: int = 4_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_vocabulary(spark: SparkSession, rank_file: str) -> ByteBPE:
    """The vocabulary of a rank file; a plain path is one of the driver's own."""
    if "://" in rank_file:
        return ByteBPE.from_rank_file(bytes(spark.read.format("binaryFile").load(rank_file).first()["content"]))
    with open(rank_file, "rb") as file:
        return ByteBPE.from_rank_file(file.read())


def encoded(docs: DataFrame, vocabulary: ByteBPE, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids of each row of ``docs``.

    A null text is empty; an empty text has no ids.  ids_sha256 is over the ids as little-endian
    unsigned 32-bit integers, decoded_sha256 over the bytes that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a few MB, as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            done = 0
            for texts in _batches_of_texts(batch.column(1)):
                rows = []
                for ids in bpe.encode_texts(texts):
                    row = [len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()]
                    rows.append(row + [ids.astype(np.int32)] * with_ids)
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())), strict=False)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], names)
                done += len(texts)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The token ids of every document, with checksums of the ids and of the text they decode to."""
    return encoded(docs, read_vocabulary(docs.sparkSession, rank_file or default_rank_file()))


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the decoded texts."""
    vocabulary = read_vocabulary(spark, rank_file or default_rank_file())
    return encoded(documents(spark, data_dir), vocabulary, with_ids=False)
