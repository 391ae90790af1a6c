"""How far apart the sources of a language are, by the words that they use.

Two sources are compared term by term through their smoothed shares, and most terms are rare: a source
holds them once, twice or not at all.  So terms are not compared one at a time.  Terms of a language are
numbered, 64 to a machine word, and for every source and count a bitmap marks the terms that the source
holds that often.  AND and a bit count over two sources' bitmaps give the number of terms with each pair
of counts, which is multiplied by what one such term contributes; terms that one of the two sources lacks
follow by complement, from the totals.

Terms with equal counts in the whole language are numbered next to each other.  Rare ones then share few
bitmaps, and a frequent term, whose counts no other term has, stands alone instead of being paired with 63
strangers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citywx.llm.corpus import documents, staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNITS = 1_000_000_000
#: Counted entries that a task holds before it hands them on, and terms numbered in one task on average.
HELD, NUMBERED = 400_000, 1_000_000

#: Lower case for A-Z, and a space for every other ASCII character; other characters are letters.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses, holders, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            n = len(counts) + 1  # one row without a term stands for the source itself
            docs = holders[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array([None, *counts], pa.binary()).cast(pa.string()),
                 pa.array([0, *counts.values()], pa.int64()), pa.array([0, *(docs[t] for t in counts)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        uses.clear()
        holders.clear()

    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            terms, counts = text.translate(_LETTERS).split(), uses[lang, source]
            held -= len(counts)
            counts.update(terms)
            holders[lang, source].update(set(terms))
            held += len(counts)
            if held > HELD:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """lang, source, term, n (uses there), total (uses in the language) and first (true for one row a term).

    Terms in fewer than ``min_documents`` documents of a language are left out.  One row with term null
    stands for each source, also if it holds no term.  Null lang, source and text count as empty.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    term = Window.partitionBy("lang", "term")
    # Dealt by term once: the grouping and the windows need no shuffle of their own.
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumns({"total": F.sum("n").over(term), "in_docs": F.sum("docs").over(term),
                          "first": F.col("source") == F.min("source").over(term)})
            .where(F.col("term").isNull() | (F.col("in_docs") >= min_documents))
            .select("lang", "source", "term", "n", "total", "first"))


def _share(n: str, size: str, terms: str = "terms") -> Column:
    """The smoothed share of a term in whole units, from its count, all counts and the number of terms."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(28,0)) * {SHARE_UNITS}) div nullif({size} + 2 * {terms}, 0)")


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long"), F.row_number().over(order).alias("rank"))


def count_bitmaps(terms: DataFrame) -> DataFrame:
    """lang, word (which 64 terms), source, n and bits: the terms among them that the source holds n times."""
    buckets = 1 + terms.count() // NUMBERED
    numbered = terms.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets))).withColumn(
        "number", F.dense_rank().over(Window.partitionBy("lang", "total", "bucket").orderBy("term")) - 1)
    return (numbered.withColumn("word", F.struct("total", "bucket", F.expr("number div 64").alias("at")))
            .groupBy("lang", "word", "source", "n").agg(F.expr("bit_or(shiftleft(1L, number % 64))").alias("bits")))


def source_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value: the gap to each other source of the language, summed over all terms.

    ``sources`` holds lang, source, size (all counts), terms (of the language) and none, the share of a
    term that the source lacks.
    """
    bitmaps = staged(count_bitmaps(terms).join(sources, ["lang", "source"]).select(
        "lang", "word", "source", "n", "bits", "none", _share("n", "size").alias("p")), "count_bitmaps")
    a = bitmaps.select("lang", "word", "source", F.col("bits").alias("a_bits"), F.col("p").alias("a"), F.col("none").alias("a0"))
    b = bitmaps.select("lang", "word", F.col("source").alias("item"), F.col("bits").alias("b_bits"), F.col("p").alias("b"), F.col("none").alias("b0"))
    # Terms that both hold, over what the totals below take them for.
    joint = (a.join(b, ["lang", "word"]).where("source < item").withColumn("both", F.expr("bit_count(a_bits & b_bits)")).where("both > 0")
             .groupBy("lang", "source", "item")
             .agg(F.sum(F.expr(f"both * ({_gap('a', 'b')} - {_gap('a', 'b0')} - {_gap('a0', 'b')} + {_gap('a0', 'b0')})")).alias("joint")))
    held = bitmaps.groupBy("lang", "source", "p", "none").agg(F.sum(F.bit_count("bits")).alias("held"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("b0"))
    alone = (held.join(other, "lang").where("source != item").groupBy("lang", "source", "item")
             .agg(F.sum(F.expr(f"held * ({_gap('p', 'b0')} - {_gap('none', 'b0')})")).alias("alone")))
    pairs = (sources.join(other, "lang").where("source < item")
             .join(joint, ["lang", "source", "item"], "left").join(alone, ["lang", "source", "item"], "left")
             .join(alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("other_alone")),
                   ["lang", "source", "item"], "left"))
    value = F.expr(f"coalesce(terms * {_gap('none', 'b0')}, 0) + coalesce(joint, 0) + coalesce(alone, 0) + coalesce(other_alone, 0)")
    both_ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", F.explode(both_ways).alias("way"), value.alias("value")).select("lang", "way.*", "value")


def marked_terms(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, item and value for each term that a source uses more than its language does."""
    return (terms.join(sources, ["lang", "source"])
            .withColumns({"p": _share("n", "size"), "q": _share("total", "lang_size")}).where("n > 0 and p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value")))


def source_audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` lists every other source of the language by distance, part ``term`` the ``top`` terms
    that mark a source.  A language without kept terms has distances of 0; no documents, no rows.
    """
    counts = staged(term_counts(docs, min_documents), "term_counts")
    terms = counts.where("term is not null")
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = staged(sizes.join(langs, "lang").withColumn("none", _share("0", "size")), "sources")
    return _ranked(source_distances(terms, sources), "pair").unionByName(
        _ranked(marked_terms(terms, sources), "term").where(F.col("rank") <= top))


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_audit(documents(spark, data_dir))
