"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find the clear cases. Looser patterns propose more candidates,
such as a phone number directly followed by other digits. Labelers vote for or
against every candidate: its shape, lists of known prefixes and endings, the
words before it, and its digits. Expectation maximisation over all votes in
the corpus estimates how reliable each labeler is. The resulting chances train a
logistic classifier that sees the candidate's form and surroundings instead of the votes. So it
also learns words that no labeler knows, in any language, and decides which
candidates join the clear cases.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches begin where a run of digits or word characters does, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = (
    re.compile(r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]+(?: ?(?:[\[(]dot[\])]|\.) ?[\w-]+)+", re.I),
    re.compile(r"(?<![:\w])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![:\w])"),
    re.compile(r"(?<![0-9])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])"),
    re.compile(r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
)
#: Texts without it hold no disguised address.
_AT = re.compile(r"[\[(]at[\])]", re.I)
#: Words that speak for a kind when they stand shortly before a candidate, and words that speak against all.
_FOR = tuple(re.compile(rf"\b(?:{words})\b", re.I) for words in (
    "e-?mail|mail|contact|write|address", "ip|host|server|address|from", "card|visa|credit|pay|paid|account",
    "tel|phone|call|fax|mobile|cell|contact"))
_AGAINST = re.compile(r"\b(?:version|release|isbn|invoice|order|serial|section|figure|part no)\b", re.I)
_ENDINGS = frozenset("com org net edu gov info io co uk de fr es eu us ca au ch at nl it se no pl br in jp".split())
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|62")
_LAST_WORD = re.compile(r"(\w+)\W*\Z")
#: How many values each feature of the classifier has: a constant, the form, the word before,
#: what follows, whether a known word speaks for or against the candidate, and the check of the digits.
_SIZES = (1, 32, 64, 4, 3, 2)
_FIRST = (0, *accumulate(_SIZES))
_WIDTH = _FIRST[-1]
#: Votes from here on include a passed check of the digits.
_SOUND = 54


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(int(d) // 5 + 2 * int(d) % 10 for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def clear_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the clear cases, by kind and start.

    Matches of a kind are the leftmost that do not overlap; those that fail
    its check are dropped.
    """
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            spans.append((3, *match.span()))
    return spans


def _votes(text: str, kind: int, start: int, end: int, clear: bool) -> int:
    """Four votes as base-three digits: 0 against, 1 none, 2 for."""
    found, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(found)
    if kind == 0:
        known = found.lower().rstrip(")]").rpartition(".")[2].strip() in _ENDINGS
        sound = len(found) <= 254
    elif kind == 1:
        known = not re.match(r"0|127\.|255\.|22[4-9]\.|2[34]\d\.", found)
        sound = len(set(found)) > 2
    elif kind == 2:
        known = bool(_ISSUERS.match(digits))
        sound = passes_luhn(digits)
    else:
        known = found[0] == "+" or digits[0] not in "01"
        sound = 8 <= len(digits) <= 15 and len(set(digits)) > 2
    context = 2 if _FOR[kind].search(before) else 0 if _AGAINST.search(before) else 1
    return (2 if clear else 1) + 3 * (2 * known) + 9 * context + 27 * (2 * sound)


def _features(text: str, kind: int, start: int, end: int, votes: int) -> list[int]:
    """The places in the classifier's weights that speak for this candidate, one for each feature."""
    form = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", text[start:end]))
    word = _LAST_WORD.search(text[max(0, start - 40):start])
    after = text[end:end + 1]
    follows = 3 if after.isalnum() else 0 if not after or after in "\r\n" else 1 if after.isspace() else 2
    values = (0, crc32(form.encode()) % _SIZES[1], crc32(word[1].lower().encode()) % _SIZES[2] if word else 0,
              follows, votes // 9 % 3, int(votes >= _SOUND))
    return [kind * _WIDTH + first + value for first, value in zip(_FIRST, values)]


def candidates(text: str | None) -> list[tuple[int, int, int, bool, int, list[int]]]:
    """(kind, start, end, clear, votes, features) of every clear case and further candidate, by kind and start."""
    text = text or ""
    clear = clear_spans(text)
    taken = sorted((start, end) for _, start, end in clear)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    found = [(*span, True) for span in clear]
    has_digit = re.search("[0-9]", text) is not None
    for kind, pattern in enumerate(_LOOSE):
        if not (_AT.search(text) if kind == 0 else has_digit and (kind != 1 or ":" in text)):
            continue
        for match in pattern.finditer(text):
            start, end = match.span()
            before = bisect_left(starts, end)
            if not before or reach[before - 1] <= start:
                found.append((kind, start, end, False))
    voted = [(*span, _votes(text, *span)) for span in sorted(found)]
    return [(*span, _features(text, *span[:3], span[4])) for span in voted]


def _estimate(counts: np.ndarray, votes: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that candidates with each vote pattern are real, by expectation maximisation.

    Each labeler has its own rates of votes for real and for false candidates.
    A fifth as many imagined votes as there are candidates say that labelers
    are more often right than wrong, else a corpus without false candidates
    would be split in two.
    """
    belief = np.array([0.1, 0.3, 0.6]) * (1 + 0.2 * counts.sum())
    chance = np.clip(0.15 + 0.7 * (votes.mean(axis=1) / 2), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for weight, sign, prior in ((counts * chance, 1, belief), (counts * (1 - chance), -1, belief[::-1])):
            odds += sign * np.log(weight.sum() + 1)
            for column in votes.T:
                rates = np.bincount(column, weight, 3) + prior
                odds += sign * np.log(rates / rates.sum())[column]
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def label_chances(patterns: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """(kind, votes, chance to be real) from the kind, votes and number of candidates of every vote pattern."""
    chances = []
    for kind in range(len(KINDS)):
        own = sorted((votes, n) for k, votes, n in patterns if k == kind)
        if own:
            codes, counts = np.array(own).T
            chance = _estimate(counts.astype(float), codes[:, None] // np.array([1, 3, 9, 27]) % 3)
            chances += [(kind, int(code), float(c)) for code, c in zip(codes, chance)]
    return chances


def train(examples: list[tuple[list[int], int, float]]) -> list[float]:
    """The classifier's weights from (features, candidates, how many of them are real by their chances).

    A candidate's weights add up to the logarithm of its odds. Kinds without examples are never accepted.
    """
    weights = np.zeros(len(KINDS) * _WIDTH)
    for kind in range(len(KINDS)):
        first = kind * _WIDTH
        weights[first] = -1
        own = [example for example in examples if example[0][0] == first]
        if not own:
            continue
        places = np.array([features for features, _, _ in own]) - first
        counts, real = np.array([example[1:] for example in own], float).T
        x = np.zeros((len(own), _WIDTH))
        np.put_along_axis(x, places, 1, axis=1)
        fit = np.zeros(_WIDTH)
        for _ in range(50):  # Newton steps of a ridge-penalised logistic regression
            fitted = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (real - counts * fitted) - fit
            curve = (x * (counts * fitted * (1 - fitted))[:, None]).T @ x + np.eye(_WIDTH)
            step = np.linalg.solve(curve, slope)
            fit += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break
        weights[first:first + _WIDTH] = fit
    return weights.tolist()


_SPANS = "array<struct<kind:int,start:int,end:int,clear:boolean,votes:int,features:array<int>>>"


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (all candidates with their votes) of every row of ``docs`` (``doc_id``, ``text``)."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("clear", pa.bool_()), ("votes", pa.int32()), ("features", pa.list_(pa.int32()))]))
    names = [field.name for field in kind.value_type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, c)) for c in candidates(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, found {_SPANS}")


def learn(scanned: DataFrame) -> list[float]:
    """The classifier's weights, learned from all candidates of a corpus.

    Candidates are counted by votes and features first. At most 81 vote patterns and 49,152
    combinations of features a kind reach Spark's driver, however large the corpus.
    """
    counts = scanned.select(F.inline("found")).groupBy("kind", "votes", "features").count().checkpoint()
    patterns = counts.groupBy("kind", "votes").agg(F.sum("count")).collect()
    chances = scanned.sparkSession.createDataFrame(
        label_chances([tuple(row) for row in patterns]), "kind int, votes int, chance double")
    examples = (counts.join(chances, ["kind", "votes"]).groupBy("features")
                .agg(F.sum("count"), F.sum(F.col("count") * F.col("chance"))))
    return train(sorted(tuple(row) for row in examples.collect()))


def accepted_spans(scanned: DataFrame, weights: list[float]) -> DataFrame:
    """``doc_id`` and ``spans``: the clear cases and the accepted candidates, by kind and start.

    A failed check of the digits is never outvoted.
    """
    known = F.array(*map(F.lit, weights))

    def accepted(span: Column) -> Column:
        odds = F.aggregate(span["features"], F.lit(0.0), lambda total, place: total + F.get(known, place))
        return span["clear"] | ((span["votes"] >= _SOUND) & (odds >= 0))

    return scanned.select("doc_id", F.filter("found", accepted).alias("spans"))


def redact(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in brackets; null texts stay null."""

    def clean(text: str | None) -> str | None:
        spans = sorted((start, end, kind) for kind, start, end, clear, votes, features in candidates(text)
                       if clear or votes >= _SOUND and sum(weights[place] for place in features) >= 0)
        out, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", cleaned("text"))
