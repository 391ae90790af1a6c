"""Quality rules for documents, with verdicts on the hosts they come from.

Each document is measured and held against rules on its own text.  The rules' failures are then
counted for each host, the hosts' failure rates are drawn towards the rate of the corpus by a beta
prior estimated from all hosts, and the verdict on a host goes back to its documents: in a
distrusted host a document has to pass every rule, elsewhere only the base rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import SPACES, documents, staged, words_of

SYMBOLS = "[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A host whose documents fail some rule at a higher rate than this is distrusted.
HOST_LIMIT = 0.5


def _count_of(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class)).cast("long")


def _neighbours(values: Column, step: int, pair) -> Column:
    """``pair`` of each element and the one ``step`` further on (null past the end)."""
    return F.zip_with(values, F.slice(values, step + 1, 1 << 30), pair)


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of runs of words, each joined to the run ``step`` words further on."""
    return _neighbours(hashes, step, lambda a, b: F.shiftleft(a, step).bitwiseXOR(F.coalesce(b, F.lit(0))))


def _repeats(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as column ``row``, with a column for each measure of the text.

    A null text has no words.  Words in repeated windows are found by sorting the hashes of all
    windows of a text with their positions; that is done only for texts in which some hash recurs.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.struct("*").alias("row"), body.alias("body"))
    df = df.select("row", "body", words_of(F.col("body")).alias("words"), F.split("body", "\n").alias("lines"))
    # A column for each step: an array used twice in one expression would be made twice.
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2):
        df = df.withColumn("hashes", _joined(F.col("hashes"), step))
    # Without a repeated run of 4 words there is no repeated run of 8.
    df = df.withColumn("hashes", F.when(_repeats(F.slice("hashes", 1, F.greatest(F.size("words") - 3, F.lit(0)))), F.col("hashes")))
    df = df.withColumn("hashes", _joined(F.col("hashes"), 4))
    df = df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        (F.length("body") - _count_of(F.col("body"), SPACE)).alias("word_chars"),
        _count_of(F.col("body"), SYMBOLS).alias("n_symbols"),
        F.filter("lines", lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0).alias("lines"),
        F.when(F.size("words") >= REPEAT_WINDOW, F.slice("hashes", 1, F.size("words") - (REPEAT_WINDOW - 1))).alias("windows"),
    )
    df = df.withColumn("sorted", F.when(
        _repeats(F.col("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.drop("windows").withColumn("same", _neighbours(F.col("sorted"), 1, lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    either = F.zip_with("same", F.concat(F.array(F.lit(False)), F.col("same")), lambda a, b: F.coalesce(a, F.lit(False)) | b)
    starts = F.zip_with("sorted", either, lambda s, twice: F.when(twice, s["i"]))
    df = df.withColumn("starts", F.sort_array(F.filter(starts, lambda i: i.isNotNull())))
    # A repeated window adds the words up to the next repeated window, at most its own length.
    gains = _neighbours(F.col("starts"), 1, lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return df.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(gains, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def with_rules(measures: DataFrame) -> DataFrame:
    """Adds a boolean column for each rule: true where the document fails it."""
    words = F.col("n_words")
    return (measures
            .withColumn("base_failed", (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words))
            .withColumn("symbols_failed", 10 * F.col("n_symbols") > words)
            .withColumn("lines_failed", 10 * F.col("n_dup_lines") > words)
            .withColumn("length_failed", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)))


RULES = ("base_failed", "symbols_failed", "lines_failed", "length_failed")


def host_verdicts(failures: DataFrame, host: str = "host", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: its shrunken failure rates and whether it is distrusted.

    The prior of a rule is the beta distribution whose mean and variance match the hosts' rates, by
    moments over all hosts weighted by their documents; hosts with few documents stay near the mean.
    """
    hosts = staged(failures.groupBy(host).agg(
        F.count("*").alias("n_docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in RULES)), "hosts")
    total = F.sum("n_docs")
    means = hosts.agg(*((F.sum(r) / F.when(total > 0, total)).alias(r) for r in RULES)).first()
    spread = hosts.agg(
        F.count("*").alias("hosts"), total.alias("docs"),
        *(F.sum(F.col("n_docs") * (F.col(r) / F.col("n_docs") - F.lit(means[r])) ** 2).alias(r) for r in RULES)).first()
    rates = []
    for r in RULES:
        mean, noise = means[r] or 0.0, (means[r] or 0.0) * (1 - (means[r] or 0.0))
        between = max(((spread[r] or 0.0) - max(spread["hosts"] - 1, 0) * noise) / max(spread["docs"] or 1, 1), 1e-6)
        weight = max(noise / between - 1, 1.0)
        rates.append(((F.col(r) + mean * weight) / (F.col("n_docs") + weight)).alias(r.replace("failed", "rate")))
    rated = hosts.select(host, "n_docs", *rates)
    worst = F.greatest(*(F.col(r.replace("failed", "rate")) for r in RULES))
    return rated.withColumn("distrusted", worst > limit)


def judged(docs: DataFrame, host: str = "source", text: str = "text", carry: tuple[str, ...] | None = None) -> DataFrame:
    """Each row of ``docs`` in column ``row`` (only the ``carry`` columns if given) with its
    measures, ``base_failed``, ``host_distrusted`` and ``kept``.

    Documents without a host count as one host.  Repeated rows are judged alike.
    """
    measures = measured(docs, text)
    row = F.struct(*(F.col("row")[c].alias(c) for c in carry)) if carry else F.col("row")
    rows = staged(with_rules(measures).withColumn("host", F.col("row")[host]).withColumn("row", row), "measures")
    verdicts = host_verdicts(rows).select(F.col("host").alias("judged_host"), "distrusted")
    failed_any = F.greatest(*RULES)
    distrusted = F.coalesce(F.col("distrusted"), F.lit(False))
    return (rows.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
            .withColumn("host_distrusted", distrusted)
            .withColumn("kept", ~F.col("base_failed") & ~(distrusted & failed_any))
            .drop("host", "judged_host", "distrusted"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judged(docs).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether quality rules keep it."""
    return judged(documents(spark, data_dir), carry=("doc_id",)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_distrusted")
