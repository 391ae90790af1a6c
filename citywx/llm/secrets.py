"""Secrets in texts: broad candidate patterns, sifted by a random forest.

Candidates are strings with a known prefix, the whole values of credential-like assignments, and long
unbroken strings with digits.  Most look-alikes (checksums, identifiers, paths, placeholders) fit these patterns too.  A random forest
trained on labelled findings removes them by the candidate's length, its character transitions (changes
between kinds of characters, and how unusual the letter pairs are in words), how much of it dictionary words cover, whether it stands in a path, and its neighbouring words.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.llm.corpus import KeyFilter, documents, row_key, staged

#: Characters that can belong to one unbroken secret, and the shortest worth looking at without other signs.
_TOKEN = re.compile(r"[A-Za-z0-9+/_~=.-]{12,}+")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?")
_ASSIGNED = re.compile(r"""([A-Za-z_][A-Za-z0-9_-]{1,40})["']?\]?[ \t]*(?:[=:]{1,2}>?)[ \t]*["']?$""")
#: The end of a credential-like name, its sign, and a word for the scheme of an authorization.
_CREDENTIAL = r"""(?ai:(?:passw|passphrase|pwd|secret|token|credential|private|bearer|login|auth(?!ors?\b)|(?<![a-z])pass(?![a-z])|(?<![a-z])aws
    |(?:api|access|account|encryption|signing|master)[_-]?key)[a-z0-9_.-]{0,40}+["']?\]?[ \t]*+[=:]{1,2}+>?[ \t]*+(?:(?:bearer|basic|token)[ ]++)?)"""
#: A value in quotes reaches to the closing one; another ends at a space, at markup or where the next assignment begins.
_VALUE = re.compile(r""""((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'
    |["']?((?:[^\s,;&<]|[,;&](?!["']?[\w.$-]{1,60}+["']?[=:])|<(?!/))++)""", re.X)
_CREDENTIAL_SIGN = re.compile(_CREDENTIAL, re.X)
_CREDENTIAL_NAMED = re.compile(_CREDENTIAL + """["']?$""", re.X)

CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "access_key", "auth",
                    "credential", "private", "bearer", "aws", "login")
HARMLESS_WORDS = ("sha", "sha1", "sha256", "md5", "checksum", "digest", "commit", "revision", "etag", "uuid", "guid", "id",
                  "hash", "integrity", "example", "sample", "placeholder", "color", "version", "build", "file", "path", "url")
DICTIONARY = ("access admin and api application are auth banner beta build cache change check class client cloud code common "
              "config connection content control count create current data database date default delete description dev display "
              "document domain email enable engine error event example export false field file filter first for format from "
              "function general group handler header here home image import index info input insert internal item json key "
              "label last license list local login main manager master message method model module name network new node not "
              "null number object option order output page password path placeholder player point private process product "
              "profile project public query read record release remote report request resource result return sample schema "
              "script search secret section select server service session setting simple source standard state static status "
              "string style system table target task template test text the time title token tool type update upload user "
              "value version view web width window with word work write your").split()
_WORDS = re.compile("|".join(sorted((w for w in DICTIONARY if len(w) > 2), key=len, reverse=True)))
_PREFIXES = re.compile(r"AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|xox[abp]-|sk_live_|rk_live_|sk-|AIza|eyJ|SG\.")
_PREFIXED = re.compile(rf"(?:{_PREFIXES.pattern})[A-Za-z0-9+/_~=.-]++")

#: Beginnings and ends of the syllables that made-up words are spelled from.
ONSETS = ("b", "br", "c", "ch", "d", "f", "fl", "g", "gr", "h", "j", "l", "m", "n", "p", "pl", "r", "s", "sh", "st", "t", "tr", "v", "w", "")
CODAS = ("", "", "", "l", "n", "r", "s", "t", "m", "nd", "ng", "ck", "st")

FEATURES = ("length", "transitions", "entropy", "digits", "hexadecimal", "upper", "dictionary", "path", "credential_near",
            "harmless_near", "assigned", "known_prefix", "quoted", "credential_assigned", "symbols", "letter_pairs")
#: Texts around a candidate are looked at this far to either side.
AROUND = 60
_KEY_TYPE = "struct<id:long,text_hash:long>"
#: Labelled findings that train the forest: at most this many of each label.
MOST_LABELLED = 2000


def _pair_bits() -> dict[str, float]:
    """How unusual each pair of letters is in dictionary words, in bits."""
    pairs = Counter(a + b for word in DICTIONARY for a, b in zip(word, word[1:], strict=False))
    firsts = Counter(pair[0] for pair in pairs.elements())
    letters = string.ascii_lowercase
    return {a + b: -math.log2((pairs[a + b] + 0.2) / (firsts[a] + 0.2 * len(letters))) for a in letters for b in letters}


_PAIR_BITS = _pair_bits()


def _letter_pairs(candidate: str) -> float:
    """The mean bits of the candidate's letter pairs; without any, those of letters drawn at random."""
    lower = candidate.lower()
    bits = [_PAIR_BITS[a + b] for a, b in zip(lower, lower[1:], strict=False) if a + b in _PAIR_BITS]
    return sum(bits) / len(bits) if bits else math.log2(len(string.ascii_lowercase))


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(before: str, candidate: str, after: str) -> list[float]:
    """The features of a candidate between the texts around it."""
    n = len(candidate)
    kinds = [_kind(c) for c in candidate]
    counts = Counter(candidate)
    near = re.findall(r"[a-z0-9_]+", before.lower())[-4:]
    covered = sum(len(m) for m in _WORDS.findall(candidate.lower()))
    return [
        float(min(n, 400)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / max(len(kinds) - 1, 1),
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(v for c, v in counts.items() if c.isdigit()) / n,
        float(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", candidate) is not None),
        sum(v for c, v in counts.items() if c.isupper()) / n,
        covered / n,
        float(candidate.count("/") >= 2 or before.endswith(("/", "\\", "://")) or "." in candidate[-5:-1]),
        float(any(word in w for w in near for word in CREDENTIAL_WORDS)),
        float(any(w in HARMLESS_WORDS for w in near[-2:])),
        float(_ASSIGNED.search(before) is not None),
        float(_PREFIXES.match(candidate) is not None),
        float(before[-1:] in "\"'" and before != "" and after[:1] == before[-1:]),
        float(_CREDENTIAL_NAMED.search(before) is not None),
        sum(v for c, v in counts.items() if not c.isalnum() and c not in "_-./ ") / n,
        _letter_pairs(candidate),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; an assignment's name is not part of it.

    A candidate can lie inside a longer one: a value of several parts is one, and so may be its parts.
    """
    found, taken = set(), 0
    for block in _KEY_BLOCK.finditer(text) if "PRIVATE KEY-----" in text else ():
        found.update(_tokens(text, taken, block.start()))
        found.add(block.span())
        taken = block.end()
    found.update(_tokens(text, taken, len(text)))
    found.update(_prefixed(text))
    found.update(_assigned_values(text))
    return sorted(found)


def _prefixed(text: str) -> Iterator[tuple[int, int]]:
    for match in _PREFIXED.finditer(text):
        a, b = match.span()
        if not text[a - 1 : a].isalnum():
            yield a, a + len(match.group().rstrip(".-"))


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """The values of credential-like assignments; of assignments nested in one unbroken value, the outermost and innermost."""
    end = inner = 0
    for sign in _CREDENTIAL_SIGN.finditer(text) if "=" in text or ":" in text else ():
        a = sign.end()
        if a < end and text[a] not in "\"'":
            inner = a
        elif value := _VALUE.match(text, a):
            if inner:
                yield inner, end
            inner, (a, b) = 0, value.span(value.lastindex)
            if value.lastindex == 3:
                b = end = a + len(value[3].rstrip(".,;)]}>\"'"))
            if a < b:
                yield a, b
    if inner:
        yield inner, end


def _tokens(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    for match in _TOKEN.finditer(text, start, end):
        a, b = match.span()
        name = re.match(r"[A-Za-z_][A-Za-z0-9_.-]*=(?=[^=])", match.group())
        a += name.end() if name else 0
        while b > a and text[b - 1] in ".-":
            b -= 1
        part = text[a:b]
        if b - a >= 8 and any(map(str.isdigit, part)) and not part.replace(".", "").replace("-", "").isdigit():
            yield a, b


def _key() -> Column:
    return row_key().cast(_KEY_TYPE)


def found_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: key of its row, doc_id, start, end (code points), a checksum of the string, and its features."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = [], []
            for place, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                for a, b in candidates(text):
                    places.append(place)
                    rows.append((a, b, hashlib.sha256(text[a:b].encode()).hexdigest(),
                                 describe(text[max(0, a - AROUND) : a], text[a:b], text[b : b + AROUND])))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types, at = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())), pa.array(places, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(at), batch["doc_id"].take(at), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["key", "doc_id", "start", "end", "secret_sha256", "features"])

    return docs.select(_key().alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"key {_KEY_TYPE}, doc_id long, start long, end long, secret_sha256 string, features array<double>")


def labelled_findings(n: int = 600, seed: int = 7) -> list[tuple[str, str, str, int]]:
    """Made-up findings (before, candidate, after, label) in the shapes that reviewers label.

    Label 1 are secrets: random strings in credential formats or behind credential names, also short
    ones, ones with symbols, and passphrases.  Label 0 are look-alikes: checksums, identifiers, paths,
    file names, long words with digits, placeholders, and the words and code that follow such names.
    Most words in them are spelled from syllables, so that the forest does not rely on the dictionary.
    """
    rng = random.Random(seed)
    pick = lambda letters, a, b: "".join(rng.choices(letters, k=rng.randint(a, b)))
    letters = string.ascii_letters + string.digits
    syllable = lambda: rng.choice(ONSETS) + rng.choice("aeiou") + rng.choice(CODAS)
    spelled = lambda: "".join(syllable() for _ in range(rng.randint(2, 3)))
    word = lambda: rng.choice(DICTIONARY) if rng.random() < 0.4 else spelled()
    prose = lambda: " ".join(pick(string.ascii_lowercase, 2, 9) for _ in range(rng.randint(0, 6)))
    hexes, lower = "0123456789abcdef", string.ascii_lowercase
    out = []
    for _ in range(n):
        name = rng.choice(("password", "api_key", "secret", "token", "AUTH_TOKEN", "db_password", "access_key", "client_secret"))
        quote, sign = rng.choice(("", '"', "'")), rng.choice(("=", " = ", ": "))
        secret = rng.choice((lambda: pick(hexes, 16, 64), lambda: pick(letters, 12, 60), lambda: pick(letters + "+/", 30, 60)))()
        out.append((f"{prose()} {name}{sign}{quote}", secret, f"{quote} {prose()}", 1))
        shaped = rng.choice((lambda: "AKIA" + pick(string.ascii_uppercase + "234567", 16, 16), lambda: "ghp_" + pick(letters, 36, 36),
                             lambda: "AIza" + pick(letters + "_-", 35, 35), lambda: "sk_live_" + pick(letters, 24, 32)))()
        out.append((f"{prose()} ", shaped, f" {prose()}", 1))
        name = rng.choice(("password", "passwd", "db_password", "secret", "token", "login_password", "api_key"))
        chosen = rng.choice((lambda: pick(letters, 6, 12), lambda: pick(letters + "!@#$%^&*?+", 8, 20),
                             lambda: pick(lower, 4, 8) + str(rng.randint(1, 9999)) + rng.choice(("", "!", "&", "#"))))()
        out.append((f"{prose()} {name}{sign}{quote}", chosen, f"{quote} {prose()}", 1))
        mark, joint = rng.choice("\"'"), rng.choice("-_.")
        out.append((f"{prose()} {name}{sign}{mark}", joint.join(rng.choice((spelled, lambda: pick(lower, 4, 9)))() for _ in range(rng.randint(2, 5))), f"{mark} {prose()}", 1))
        name = rng.choice(("sha256", "md5", "commit", "checksum", "etag", "build id", "uuid", "revision"))
        out.append((f"{prose()} {name}{rng.choice((' ', sign))}{quote}", pick(hexes, 16, 64), f"{quote} {prose()}", 0))
        path = "/".join([word(), word() + str(rng.randint(0, 99)), word()]) + rng.choice((".html", ".png", "", ".json"))
        out.append((f"{prose()} {rng.choice(('', 'https://', '/'))}", path, f" {prose()}", 0))
        plain = rng.choice((lambda: f"{word()}_{word()}_{rng.randint(0, 2030)}", lambda: f"{rng.randint(1, 99)}.{pick(string.ascii_lowercase, 9, 20)}",
                            lambda: f"{pick(string.ascii_lowercase, 10, 20)}{rng.randint(0, 99)}", lambda: f"mail{rng.randint(0, 99)}.{word()}.com",
                            lambda: f"{rng.randint(1990, 2030)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}"))()
        out.append((f"{prose()} ", plain, f" {prose()}", 0))
        out.append((f"{prose()} {rng.choice(('password', 'token', 'key'))}{sign}{quote}", f"your_{word()}_{word()}_{rng.randint(1, 9)}", f"{quote} {prose()}", 0))
        name = rng.choice(("password", "Password", "token", "secret", "auth", "login", "private", "api_key"))
        spoken = rng.choice((lambda: pick(lower, 2, 10), lambda: pick(lower, 2, 9).capitalize(), word))()
        out.append((f"{prose()} {name}: ", spoken, f" {prose()}", 0))
        code = rng.choice((lambda: f"{word()}.{word()}", lambda: f"{word()}_{word()}()", lambda: f"${{{word().upper()}_{word().upper()}}}",
                           lambda: f"<{word()}>", lambda: "*" * rng.randint(3, 12), lambda: f"{word()}[{word()}]", lambda: rng.choice(("None", "null", "true", "false", "0"))))()
        out.append((f"{prose()} {name}{rng.choice(('=', ' = ', ': '))}", code, f" {prose()}", 0))
        out.append((f"{prose()} ", rng.choice(("sk-", "SG.", "eyJ")) + pick(lower, 2, 8), f" {prose()}", 0))
    return out


def trained_forest(spark: SparkSession, findings: list[tuple[str, str, str, int]]) -> RandomForestClassificationModel:
    """A forest fitted on at most MOST_LABELLED findings of each label."""
    rows = [(float(label), describe(before, candidate, after)) for wanted in (0, 1)
            for before, candidate, after, label in [f for f in findings if f[3] == wanted][:MOST_LABELLED]]
    data = spark.createDataFrame(rows, "label double, features array<double>").coalesce(1)
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=11, featureSubsetStrategy="sqrt")
    return forest.fit(data.select("label", array_to_vector("features").alias("features")))


def secrets_found(docs: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """doc_id, start, end, secret_sha256 and score of each secret; the secrets themselves stay out.

    Null and empty texts have none.  Positions are code points, the end exclusive.  A secret that is part
    of a longer one has a row of its own.
    """
    return _judged(docs, model, least).drop("key")


def _judged(docs: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    found = found_candidates(docs).withColumn("features", array_to_vector("features"))
    return (model.transform(found).withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least)
            .select("key", "doc_id", "start", "end", "secret_sha256", "score"))


def without_secrets(docs: DataFrame, model: RandomForestClassificationModel | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; n_chars, where there is one, follows the text.

    Rows that repeat a doc_id or have none are masked by their own text: a secret is found again by its checksum.
    """
    model = model or trained_forest(docs.sparkSession, labelled_findings())
    found = staged(_judged(docs, model), "secrets")
    spots = staged(found.groupBy(F.col("key").alias("secret_key")).agg(F.collect_set("secret_sha256").alias("secret_hashes")), "spots")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, hashes in zip(batch["text"], batch["secret_hashes"], strict=True):
                text, secret = value.as_py(), set(hashes.as_py() or ())
                parts, done = [], 0
                for a, b in candidates(text) if text and secret else ():
                    if b > done and hashlib.sha256(text[a:b].encode()).hexdigest() in secret:
                        parts += [text[done:a], mask] if a >= done else []
                        done = b
                texts.append("".join([*parts, text[done:]]) if parts else text)
            columns = {name: batch[name] for name in batch.schema.names if name != "secret_hashes"} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) if t is not None else None for t in texts], batch["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns)

    rows = KeyFilter(spots.select("secret_key")).marked(docs.select(F.struct("*").alias("row"), _key().alias("row_key")), "row_key")
    # Texts without secrets stay where they are.
    plain = rows.where("not listed").select("row.*")
    if "n_chars" in docs.columns:
        plain = plain.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    looked_up = rows.where("listed").join(spots, F.col("row_key") == F.col("secret_key"), "left")
    return plain.unionByName(looked_up.select("row.*", "secret_hashes").mapInArrow(masked, docs.schema))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret found in the documents, by position and checksum."""
    return secrets_found(documents(spark, data_dir), trained_forest(spark, labelled_findings()))
