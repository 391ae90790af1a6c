"""Personal data in texts, by weak supervision.

Addresses and numbers in standard notation are found by fixed rules (the base spans) and always count.
Looser notations (``jane at host dot org``, a phone number without its plus, a shorter card number)
are candidates on which labelers vote for, against or not at all: regular expressions look at the
form, gazetteers at known endings, prefixes and calling codes, and context labelers at the words
around.  Nobody labels spans by hand.  Expectation-maximisation over all candidates of the corpus
estimates how reliable each labeler is and how likely each span is personal data; on these
likelihoods a logistic span classifier is trained, and it decides.  Besides the votes it sees the shape
of the span, so it also judges spans on which the labelers are silent.

Votes and shapes take few values, so the corpus enters the training as exact counts of their patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import documents, staged

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_EMAIL = re.compile(
    r"(?<![\w.%+-])[A-Za-z0-9._%+-]{2,64}+ ?(?:\[at\]|\(at\)|(?<= )at(?= )) ?"
    r"[A-Za-z0-9-]{2,63}+(?:(?: ?\[dot\] ?| ?\(dot\) ?| dot |\.)[A-Za-z0-9-]{2,63}+){1,4}", re.I)
_LOCAL_PHONE = re.compile(r"(?<![\w+.(-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-]|\.[0-9])")
_IP6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")

#: Endings of mail and host names, prefixes of card numbers by issuer, and area or trunk prefixes of phone numbers.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "eu", "ch", "at", "nl", "ca", "us")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "300", "36", "38")
TRUNKS = ("0", "1", "(0", "(2", "(3", "(4", "(5", "(6", "(7", "(8", "(9")
#: Words before a span that speak for its kind, and words that speak against any.
SPEAKS_FOR = {
    "email": ("mail", "email", "e-mail", "write", "contact", "correo"),
    "ip": ("ip", "address", "host", "server", "from", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "contact", "cell"),
}
SPEAKS_AGAINST = ("version", "isbn", "id", "no", "number", "page", "order", "total", "code", "ref", "serial", "item", "section")
#: For, against, or no opinion.
LABELERS = ("form", "gazetteer", "words_before", "words_against", "standing")
#: What the classifier sees of a span itself, and how many values each takes: its runs of letters and digits, what
#: separates them, and the characters before and after it.
SHAPES = {"runs": 9, "separator": 5, "before": 3, "after": 3}


def luhn(digits: str) -> bool:
    """Whether a number's last digit is right by the Luhn rule."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of the standard notations, each kind from left to right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        # No later local part can begin before this sign.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.group().split("."))):
            yield 1, *match.span()
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() and 16 <= len(digits := _digits(match.group())) <= 19 and luhn(digits):
            yield 2, *match.span()
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(match.group())) <= 15:
            yield 3, *match.span()


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of looser notations, which the classifier has to confirm."""
    lower = text.lower() if "at" in text or "AT" in text else ""
    if "[at]" in lower or "(at)" in lower or " at " in lower:
        yield from ((0, *m.span()) for m in _SPELLED_EMAIL.finditer(text))
    if text.count(":") >= 7:
        yield from ((1, *m.span()) for m in _IP6.finditer(text))
    for match in _CARD.finditer(text):
        apart = not re.search(r"\w", text[max(0, match.start() - 1) : match.start()] + text[match.end() : match.end() + 1])
        if 13 <= match.end() - match.start() and apart and 13 <= len(_digits(match.group())) <= 15:
            yield 2, *match.span()
    yield from ((3, *m.span()) for m in _LOCAL_PHONE.finditer(text))


def votes(text: str, kind: int, start: int, end: int) -> tuple[int, ...]:
    """What each of the LABELERS says of a span: 1 for, -1 against, 0 nothing."""
    span, name = text[start:end], KINDS[kind]
    before = re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)?", text[max(0, start - 40) : start].lower())[-3:]
    if name == "email":
        form = 1 if "@" in span or re.search(r"[\[(](at|dot)[\])]", span, re.I) else -1 if span.lower().count(" at ") != 1 else 0
        known = 1 if re.split(r"[^A-Za-z0-9]+", span.lower())[-1] in ENDINGS else -1
    elif name == "ip":
        form = -1 if span.startswith("0") else 1
        known = 1 if span.startswith(("10.", "192.168.", "172.", "2001:", "fe80:")) else 0
    elif name == "card":
        form = 1 if luhn(_digits(span)) else -1
        known = 1 if _digits(span).startswith(ISSUERS) else -1
    else:
        form = 1 if re.fullmatch(r"\+.*|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else -1 if span.count(".") == 1 else 0
        known = 1 if span.startswith(("+", *TRUNKS)) else 0
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    return (form, known, int(any(w in SPEAKS_FOR[name] for w in before)), -int(any(w in SPEAKS_AGAINST for w in before)),
            -1 if re.search(r"[\w/=$€#%]", around) else 0)


def shape(text: str, start: int, end: int) -> tuple[int, ...]:
    """The values of SHAPES for a span."""
    between = set("".join(re.split(r"[^\W_]+", text[start:end])))
    separator = 0 if not between else 1 + " -.".index(*between) if len(between) == 1 and between <= set(" -.") else 4
    beside = lambda c, marks: 0 if not c or c.isspace() else 1 if c in marks else 2
    return (min(len(re.findall(r"[^\W_]+", text[start:end])), SHAPES["runs"] - 1), separator,
            beside(text[max(0, start - 1) : start], ":([<\"'"), beside(text[end : end + 1], ".,;:!?)]>\"'"))


def pattern(text: str, kind: int, start: int, end: int) -> str:
    """A span's kind, votes and shape as text."""
    return ":".join((str(kind), *(",".join(map(str, values)) for values in (votes(text, kind, start, end), shape(text, start, end)))))


def found_spans(docs: DataFrame) -> DataFrame:
    """doc_id, the checksum of the base spans, and all candidate spans of each row.

    A span has its kind's number, start and end (code points, end exclusive), whether it is a base
    span, and its pattern of votes and shape.  Loose spans that touch a base span are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("pattern", pa.string())])
        for batch in batches:
            sums, found = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = list(base_spans(text))
                sums.append(hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base).encode()).hexdigest())
                loose, taken = [], sorted((a, b) for _, a, b in base)
                starts = np.array([a for a, _ in taken])
                reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
                for k, a, b in loose_spans(text):
                    i = np.searchsorted(starts, b)  # the base spans that start before this one ends
                    if not i or reach[i - 1] <= a:
                        loose.append((k, a, b))
                found.append([{"kind": k, "start": a, "end": b, "base": own, "pattern": pattern(text, k, a, b)}
                              for own, spans in ((True, base), (False, loose)) for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.string()), pa.array(found, pa.list_(span))],
                                             ["doc_id", "base_sha256", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, base_sha256 string, found array<struct<kind:int,start:long,end:long,base:boolean,pattern:string>>")


def estimated_truth(kinds: np.ndarray, said: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """How likely spans with each vote pattern are personal data, by expectation-maximisation.

    Labelers are taken to err independently given the truth.  Each has a chance to vote for, against
    or not at all on true and on false spans; these chances and each kind's share of true spans are
    estimated in turn with the likelihoods.  It starts from the mean vote.
    """
    truth = 1 / (1 + np.exp(-2.0 * said.sum(axis=1)))
    for _ in range(rounds):
        odds = np.zeros(len(counts))
        for k in np.unique(kinds):
            own = kinds == k
            share = (counts[own] @ truth[own] + 1) / (counts[own].sum() + 2)
            odds[own] = np.log(share / (1 - share))
        for j in range(said.shape[1]):
            for vote in (-1, 0, 1):
                own = said[:, j] == vote
                on_true = (counts[own] @ truth[own] + 0.5) / (counts @ truth + 1.5)
                on_false = (counts[own] @ (1 - truth[own]) + 0.5) / (counts @ (1 - truth) + 1.5)
                odds[own] += np.log(on_true / on_false)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def span_classifier(patterns: list[tuple[str, int]]) -> set[str]:
    """The patterns that the trained classifier takes for personal data."""
    if not patterns:
        return set()
    parts = [p.split(":") for p, _ in patterns]
    kinds = np.array([int(k) for k, _, _ in parts])
    said, seen = (np.array([[int(v) for v in part[i].split(",")] for part in parts]) for i in (1, 2))
    counts = np.array([float(n) for _, n in patterns])
    truth = estimated_truth(kinds, said, counts)
    # The same shape means other things in other kinds.
    shapes = [np.eye(len(KINDS) * n)[kinds * n + seen[:, i]] for i, n in enumerate(SHAPES.values())]
    x = np.hstack([np.eye(len(KINDS))[kinds], said == 1, said == -1, *shapes]).astype(float)
    # Spans of which no labeler said anything teach nothing; they are judged by what the others taught.
    taught = counts * (said != 0).any(axis=1)
    weights, scale = np.zeros(x.shape[1]), taught / max(taught.sum(), 1)
    for _ in range(30):  # Newton's method for ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (scale * (p - truth)) + 1e-4 * weights
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return {p for (p, _), score in zip(patterns, x @ weights, strict=True) if score > 0}


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the base spans' counts by kind and checksum, and all spans of each row of ``docs``.

    ``spans`` lists kind:start:end, by kind and start, joined by commas.  A null text is empty and an
    empty text has none.  Repeated rows are judged alike.
    """
    found = staged(found_spans(docs), "spans")
    counts = found.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count()
    # Votes and shapes allow a fixed number of patterns, and few of them occur, however large the corpus is.
    taken = span_classifier([tuple(row) for row in counts.orderBy("pattern").collect()])
    chosen = F.sort_array(F.filter("found", lambda s: s["base"] | s["pattern"].isin(sorted(taken))))
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform(chosen, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))

    def count_of(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long")

    of_kind = [count_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *of_kind, "base_sha256", F.array_join(listed, ",").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind and position."""
    return personal_data(documents(spark, data_dir))
