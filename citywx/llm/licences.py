"""Licence notices in documents, by diagonal voting.

Every pair of consecutive words of every document is joined by its hash to the places where known
phrases and notices have that pair.  A hit votes for its diagonal, the document's position less the
template's.  A copy of a template puts all its votes on one diagonal; one with words added or left out
spreads them over neighbouring diagonals, which are merged.  A merged span is verified by how many of the
template's word pairs it has, each counted once however often it recurs; enough of them on a stretch of about
the template's length are a notice of that licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citywx.llm.corpus import documents

#: Phrases that count wherever their words stand consecutively: label and words.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Notices that also count if a few words differ: label and words, 65 at most, as a span's pairs are bits of one long.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)
#: Diagonals this close belong to one span, and the share of a notice's votes that makes one.
NEAR = 3
ENOUGH = 0.7

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: At the ends of a text; the last run is not tried again from its second character on.
_AROUND_WORDS = rf"\A{_BETWEEN_WORDS}|(?<!{_BETWEEN_WORDS[:-1]}){_BETWEEN_WORDS}\z"
_END = "end of text"


def _pair_hash(first: Column, second: Column) -> Column:
    """The hash that pairs are joined by; the last word of a text has no second and marks its end."""
    return F.when(second.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(first, second))


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, template, label, offset, votes, exact): every word pair of the templates above."""
    rows = [("", None, _END, _END, 0, 0, True)]
    for exact, templates in ((True, PHRASES), (False, NOTICES)):
        for label, text in templates:
            words = text.split()
            rows += [(a, b, text, label, i, len(words) - 1, exact) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    table = spark.createDataFrame(rows, "first string, second string, template string, label string, offset int, votes int, exact boolean")
    return table.withColumn("pair", _pair_hash(F.col("first"), F.col("second"))).drop("first", "second")


def diagonals(docs: DataFrame) -> DataFrame:
    """Votes for each row, template and diagonal, and one row for the end of each text.

    Row ids hold within this one query, which reads each document once.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))
    inner = F.regexp_replace(lowered, _AROUND_WORDS, "")
    words = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), inner.alias("body")).select(
        "row_id", "doc_id", F.when(F.length("body") > 0, F.split("body", _BETWEEN_WORDS)).alias("words"))
    pairs = words.select("row_id", "doc_id", F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, 1 << 30).alias("second"))).alias("at", "two"))
    hits = pairs.select("row_id", "doc_id", "at", _pair_hash(F.col("two")["first"], F.col("two")["second"]).alias("pair")).join(
        F.broadcast(template_pairs(docs.sparkSession)), "pair")  # a few hundred rows, whatever the corpus
    return hits.groupBy("row_id", "doc_id", "template", "label", "votes", "exact", (F.col("at") - F.col("offset")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, offset)")).alias("places"), F.min("at").alias("low"), F.max("at").alias("high"))


def spans(votes: DataFrame) -> DataFrame:
    """Neighbouring diagonals of a notice merged into spans; phrases and ends stay as they are."""
    order = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(upto))
            .groupBy("row_id", "doc_id", "template", "label", "votes", "exact", "span")
            .agg(F.bit_count(F.bit_or("places")).alias("hits"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("diagonal").alias("start")))


def licence_notices(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, places of the exact phrases, labels and a score for each row of ``docs``.

    n_base counts the places of PHRASES, first_word and last_word are the smallest and largest word
    (from 0) at which one starts, base_labels their labels.  labels adds those of NOTICES.  The score is
    the largest share of a template's word pairs found together.  Null and empty texts have no words.
    """
    found = spans(diagonals(docs))
    share = F.least(F.col("hits") / F.greatest("votes", F.lit(1)), F.lit(1.0))
    end, phrase = F.col("label") == _END, F.col("exact") & (F.col("label") != _END)
    whole = phrase & (F.col("hits") == F.col("votes"))
    compact = F.col("high") - F.col("low") < 1.3 * F.col("votes") + NEAR
    notice = ~F.col("exact") & (share >= ENOUGH) & compact
    listed = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("row_id", "doc_id").agg(
        F.coalesce(F.max(F.when(end, F.col("high") + 1)), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        listed(whole).alias("base_labels"), listed(whole | notice).alias("labels"),
        F.coalesce(F.max(F.when(~end & compact, share)), F.lit(0.0)).alias("score")).drop("row_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_notices(documents(spark, data_dir))
