"""Personal data in texts: fixed formats, and what their usual surroundings reveal besides."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, by_batch, documents, text_or_empty

#: Kinds with a fixed format, then the kind that only its surroundings can tell.
FORMATS = ("email", "ip", "card", "phone")
KINDS = (*FORMATS, "secret")
ROUNDS = 3
LEAST_SEEDS = 5
CONFIDENT = 0.8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUPED = re.compile(r"(?<![\w@])(?:\((?=[0-9]+\)))?([0-9](?:\)?[ .-]?\(?[0-9])+)(?![\w@])")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_BEFORE = re.compile(r"(?<![^\W_])([^\W_]++)([^\w\n]*+)$")
_AFTER = re.compile(r"[^\w\n]*([^\W_]+)")
_CODE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{8,}+")
_RANDOM = re.compile(r"[0-9a-fA-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9]{20,}")
_PUBLIC = re.compile("sha|md0|checksum|digest|hash|etag|commit|revision|version|uuid")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards, so that long runs without one cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots, leftmost first; each part is at most 255."""
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts, at, k = run[0].split("."), run.start(), 0
        while k + 4 <= len(parts):
            four = parts[k : k + 4]
            n = 4 if all(four) else 1
            if n == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in four):
                yield at, at + sum(map(len, four)) + 3
            at += sum(map(len, parts[k : k + n])) + n
            k += n


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def _numbers(pattern: re.Pattern, text: str, least: int, most: int, check=lambda digits: True) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        if m.end() - m.start() >= least:
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and check(digits):
                yield m.span()


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of e-mail and IP addresses, card and phone numbers, by kind, then start."""
    found = (
        _emails(text),
        _addresses(text),
        _numbers(_DIGITS, text, 13, 19, luhn),
        _numbers(_PHONE, text, 9, 15) if "+" in text else (),
    )
    return [(kind, *span) for kind, spans in zip(FORMATS, found) for span in spans]


def plausible(word: str) -> list[str]:
    """The kinds that an identifier in another notation could belong to."""
    digits = sum(map(str.isdigit, word))
    letters = sum(map(str.isalpha, word))
    if "@" in word.strip("@") and letters:
        return ["email"]
    if letters == 0 and 12 <= digits <= 19:
        return ["card"]
    if letters == 0 and 7 <= digits <= 15:
        return ["phone"]
    return []


def _word(letters: str) -> str:
    return re.sub(r"[0-9]+", "0", letters.lower())


def patterns(text: str, start: int, end: int) -> list[str]:
    """What surrounds a mention on its line: ``word _`` or ``word= _`` before it and ``_ word`` after it.

    Punctuation is left out, but for a colon or an equals sign before the
    mention. Of words longer than 24 characters the nearest 24 count.
    """
    out = []
    if left := _BEFORE.search(text[max(0, start - 48) : start]):
        out.append(f"{_word(left[1][-24:])}{'=' if re.search('[:=]', left[2]) else ''} _")
    if right := _AFTER.match(text[end : end + 48]):
        out.append(f"_ {_word(right[1][:24])}")
    return out


def _name(value: str) -> str:
    """Equal values have equal names; a name is short however long the value is."""
    return hashlib.blake2b(value.lower().encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def secrets(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """(start, end, pattern, seed) of words with letters and digits that are assigned to a name, as in ``key = "..."``.

    Long random strings are seeds. Names of check sums and versions are skipped.
    """
    for m in _CODE.finditer(text):
        word = m[0]
        if re.search("[0-9]", word) and re.search("[A-Za-z]", word):
            left = patterns(text, m.start(), len(text))
            if left and left[0].endswith("= _") and not _PUBLIC.match(left[0]):
                yield *m.span(), left[0], _RANDOM.fullmatch(word) is not None


def _blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with line breaks in place of the sorted spans."""
    out, at = [], 0
    for a, b in spans:
        if b > at:
            out += [text[at : max(a, at)], "\n" * (b - max(a, at))]
            at = b
    return "".join([*out, text[at:]])


def mentions(text: str) -> list[tuple[str, int, int, list[str], str, bool]]:
    """(kind, start, end, patterns, value, seed) of all known formats, and of other words and groups of digits that could be identifiers."""
    found = known_formats(text)
    taken = sorted((a, b) for _, a, b in found)
    others, k, starts = [], 0, set()
    for m in _MARKED.finditer(text):
        word = m[0].strip(".,;:!?()[]{}<>\"'")
        if len(word) < 7 or not (kinds := plausible(word)):
            continue
        start = m.start() + m[0].index(word)
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= start + len(word):
            others += [(kind, start, start + len(word)) for kind in kinds]
            starts.add(start)
    blanked = _blanked(text, taken)
    for m in _GROUPED.finditer(blanked):
        if " " in m[0] and m.start(1) not in starts:
            others += [(kind, *m.span()) for kind in plausible(m[0])]
    out = [(kind, a, b, patterns(text, a, b), _name(text[a:b]), True) for kind, a, b in found]
    out += [(kind, a, b, patterns(text, a, b), _name(text[a:b]), False) for kind, a, b in others]
    return out + [("secret", a, b, [pattern], _name(text[a:b]), seed) for a, b, pattern, seed in secrets(blanked)]


def confident_patterns(edges: DataFrame, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """Score patterns and values in turn, and return the (kind, pattern) pairs that nearly always surround personal data.

    ``edges`` has ``kind``, ``pattern``, ``value`` and ``seed``. Seeds have
    belief 1. A pattern is worth the mean belief of its different values. Values of
    other kinds and one doubtful value count against it, so words that stand next
    to anything earn no trust. Another value is believed as much as its best
    pattern. Patterns need ``LEAST_SEEDS`` seeds.
    """
    belief = F.col("seed").cast("double")
    scored = edges.withColumn("belief", belief)
    for _ in range(rounds):
        rated = scored.groupBy("kind", "pattern").agg(F.sum("belief").alias("belief"), F.count("*").alias("n"), F.sum(belief).alias("seeds"))
        of_all_kinds = F.sum("n").over(Window.partitionBy("pattern"))
        rated = rated.withColumn("worth", F.col("belief") / (of_all_kinds + 1)).filter(F.col("seeds") >= LEAST_SEEDS)
        trusted = work.keep(rated.select("kind", "pattern", "worth"))
        best = edges.join(trusted, ["kind", "pattern"]).groupBy("kind", "value").agg(F.max("worth").alias("worth"))
        scored = work.keep(
            edges.join(best, ["kind", "value"], "left")
            .withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("worth", F.lit(0.0)))).drop("worth")
        )
    return trusted.filter(F.col("worth") >= CONFIDENT).select("kind", "pattern")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``known`` and ``found`` spans as arrays of (kind number, start, end), in code points.

    ``known`` are the fixed formats. They and long random strings are seeds of
    patterns, the words on either side. Patterns that are right nearly always
    then point out secrets and identifiers in other notations, listed in
    ``found``. Null and empty texts have no spans. Repeated rows are treated
    alike and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "personal_data")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))

    def find(batches):
        for rows in batches:
            yield {"doc_id": rows["doc_id"], "mentions": [[dict(zip(names, m)) for m in mentions(t)] for t in rows["text"]]}

    names = ("kind", "start", "end", "patterns", "value", "seed")
    shape = "struct<kind: string, start: long, end: long, patterns: array<string>, value: string, seed: boolean>"
    read = work.keep(by_batch(rows, find, f"doc_id long, mentions array<{shape}>").withColumn("row", F.monotonically_increasing_id()))
    each = read.select("row", F.inline("mentions")).withColumn("pattern", F.explode("patterns"))
    edges = work.keep(each.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed")))

    def span(mention):
        number = F.array_position(F.array(*map(F.lit, KINDS)), mention["kind"])
        return F.struct(number.alias("kind"), mention["start"].alias("start"), mention["end"].alias("end"))

    def fixed(mention):
        return mention["seed"] & (mention["kind"] != "secret")

    new = each.filter(~fixed(each)).join(confident_patterns(edges, work), ["kind", "pattern"])
    new = new.groupBy("row").agg(F.collect_set(span(new)).alias("found"))
    known = F.transform(F.filter("mentions", fixed), span)
    none = F.array().cast("array<struct<kind: bigint, start: bigint, end: bigint>>")
    return read.join(new, "row", "left").select("doc_id", known.alias("known"), F.coalesce("found", none).alias("found"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed formats, all spans, and how many of them are secrets."""

    def written(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(
            F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"] - 1), s["start"], s["end"])), ","
        )

    def count(spans, kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind) + 1)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents(spark, folder)).select(
        "doc_id", *(count("known", kind) for kind in FORMATS), F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.concat("known", "found")).alias("spans"), count("found", "secret"),
        F.size(F.concat("known", "found")).cast("long").alias("n_spans"),
    )
