"""What the corpus operators share: the input tables, staged results and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.session import new_run_folder
from citywx.sources.store import stage
from citywx.sources.tables import read_table

#: The characters between words: space and the control characters 9 to 13.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


#: Folders of the tables that ``staged`` wrote while an ``InnerTables`` noted them.
_NOTED: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared run folder and read back, so that neither a
    later job nor a lost executor computes it again."""
    folder = new_run_folder(df.sparkSession, "corpus")
    if (noted := _NOTED.get()) is not None:
        noted.append(folder)
    return stage(df, folder, name)


class InnerTables:
    """The tables that operators stage for themselves, to be deleted once nobody reads them."""

    def __init__(self):
        self.folders: list[str] = []

    @contextmanager
    def noted(self) -> Iterator[None]:
        """Notes the tables staged within."""
        before = _NOTED.set(self.folders)
        try:
            yield
        finally:
            _NOTED.reset(before)

    def delete_all_but(self, in_use: DataFrame) -> None:
        """Deletes the noted tables, but for those that ``in_use`` still reads."""
        spark, read = in_use.sparkSession, in_use.inputFiles()
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        kept = [f for f in self.folders if any(f"{f}/" in file for file in read)]
        for folder in set(self.folders).difference(kept):
            path = hadoop(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.folders[:] = kept


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null or blank text."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that tells rows apart by id and text, also where ids are null or repeated.

    Rows that share it are equal in both, so any result drawn from the text is theirs alike.
    """
    return F.struct(F.coalesce(F.col(doc_id), F.lit(0)).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


class KeyFilter:
    """Tells rows whose key surely is not among ``keys``, so that a join with them need not deal those out.

    Each key sets one bit of a bitmap by its hash.  The bitmap is sent to all tasks, so its size is bounded;
    for very many keys it lets more rows through.  Those have to be looked up among the keys themselves.
    """

    BLOCK_BITS = 15  # what ``bitmap_construct_agg`` packs into one value
    BITS_PER_KEY = 16
    MOST_BLOCKS = 2048  # 8 MB

    def __init__(self, keys: DataFrame):
        self.type = keys.schema[0].dataType
        self.blocks = max(1, min(self.MOST_BLOCKS, keys.count() * self.BITS_PER_KEY >> self.BLOCK_BITS))
        places = keys.select(self._place(F.col(keys.columns[0])).alias("place"))
        blocks = places.select(F.shiftright("place", self.BLOCK_BITS).alias("block"), self._bit(F.col("place")).alias("bit"))
        # Dealt out first: a key is smaller than a bitmap from each task.
        self.bitmaps = staged(blocks.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")), "key_filter")

    def _place(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast(self.type)), F.lit(self.blocks << self.BLOCK_BITS))

    def _bit(self, place: Column) -> Column:
        return place.bitwiseAND(F.lit((1 << self.BLOCK_BITS) - 1))

    def marked(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with ``listed``: false where the key is not among the keys, true where it may be."""
        placed = rows.withColumn("place", self._place(F.col(key))).withColumn("block", F.shiftright("place", self.BLOCK_BITS))
        bit = self._bit(F.col("place")).cast("int")
        byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
        listed = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1, F.lit(False))
        return placed.join(F.broadcast(self.bitmaps), "block", "left").select(*rows.columns, listed.alias("listed"))


class WordHashes(dict):
    """64-bit hashes of words, computed once while the word is remembered."""

    def __init__(self, most: int = 400_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out, done, span, power = None, 0, 1, hashes
    # Doubling: a run is put together from runs whose lengths are powers of two.
    while True:
        if length & span:
            part = power[done : done + n]
            out = part.copy() if out is None else mixed(out, part, span)
            done += span
        span *= 2
        if span > length:
            return out
        power = mixed(power[: -(span // 2)], power[span // 2 :], span)


def mixed(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each pair of hashes; their order counts."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    out ^= out >> np.uint64(29)
    out += right
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out
