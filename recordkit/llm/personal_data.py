"""Personal data in texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Looser patterns propose more places.  Four labelers vote on every
proposal: the strict pattern, its format, a gazetteer and the words around it.
Expectation-maximisation over the counts of all vote patterns in the corpus
estimates how reliable each labeler is, without any labelled text.  The
probabilities it gives train a classifier on the shape and surroundings of a
span, which decides on the proposals that the strict patterns don't cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.batches import work_out
from recordkit.llm.spans import Span, digest, outside, written
from recordkit.workspace import materialize

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_AT = re.compile(r"\x20?[\[({]\x20?at\x20?[\])}]\x20?|\x20at\x20(?=[A-Za-z0-9-]+\x20dot\x20)")
_DOTTED = re.compile(r"[A-Za-z0-9-]+(?:(?:\x20?[\[({]\x20?dot\x20?[\])}]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]+)+")
#: Looser forms: IPv6 addresses, cards with other marks, phone numbers without a country code.
LOOSE = (
    ("ip", re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w.])")),
    ("phone", re.compile(r"(?<![\w.+/-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}(?![\w/-]|\.[0-9])")),
)

_DIGITS = re.compile(r"[0-9]")
_TOP_LEVEL = frozenset("com org net edu gov io info biz eu de fr es it nl ch at be uk us ca au jp br mx ar".split())
#: Words that go with each kind, and words that go with other numbers.
_NEAR = {
    "email": frozenset("mail email e-mail contact write reach kontakt courriel correo".split()),
    "ip": frozenset("ip host server address login client adresse dirección".split()),
    "card": frozenset("card visa mastercard amex credit debit payment karte carte tarjeta".split()),
    "phone": frozenset("phone tel telephone mobile cell call fax telefon téléphone teléfono".split()),
}
_OTHER = frozenset("version isbn issn order invoice ticket page figure table section id no nr code date".split())
_WORDS = re.compile(r"[^\W\d_][\w-]*")


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _in_byte(number: str) -> bool:
    """Whether a number without leading zeros is at most 255."""
    return len(number) < 4 and int(number or 0) < 256


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _addresses(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, looked for at each sign between name and domain."""
    end = 0
    for sign in at.finditer(text):
        start = sign.start()
        while start > end and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        if start < sign.start() and sign.start() >= end and (found := domain.match(text, sign.end())):
            end = found.end()
            yield start, end


_SIGN = re.compile("@")


def strict_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by kind and then by start."""
    found: list[Span] = [("email", *span) for span in _addresses(text, _SIGN, _DOMAIN)] if "@" in text else []
    if not _DIGITS.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_in_byte(n.lstrip("0")) for n in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def loose_spans(text: str) -> list[Span]:
    """Places that may hold personal data in other forms."""
    found: list[Span] = [("email", *span) for span in _addresses(text, _AT, _DOTTED)]
    if _DIGITS.search(text):
        found += [(kind, *m.span()) for kind, pattern in LOOSE for m in pattern.finditer(text)]
    return found


def votes(text: str, span: Span, strict: bool) -> tuple[int, int, int, int]:
    """1 for, -1 against, 0 for no opinion: the strict pattern, the format, the gazetteer, the words around."""
    kind, start, end = span
    part = text[start:end]
    digits = _digits(part)
    last = re.split(r"[^A-Za-z0-9]+", part.strip("])} "))[-1].lower()
    shape, known = 0, 0
    if kind == "email":
        shape = 1 if last.isalpha() and len(last) >= 2 else -1
        known = 1 if last in _TOP_LEVEL else 0
    elif kind == "card":
        shape = 1 if luhn(digits) else -1
        known = 1 if digits[0] in "3456" else -1
    elif kind == "phone":
        shape = 1 if 9 <= len(digits) <= 13 else -1
        known = -1 if re.fullmatch(r"(?:19|20)[0-9]{2}\D.*|.*\D(?:19|20)[0-9]{2}", part) else 0
    elif ":" not in part:
        shape = -1 if re.search(r"(?:^|\.)0[0-9]", part) else 1
        known = -1 if part.startswith("0.") else 0
    near = {w.lower() for w in _WORDS.findall(text[max(0, start - 40) : start])[-5:]}
    around = 1 if near & _NEAR[kind] else -1 if near & _OTHER else 0
    return int(strict), shape, known, around


def shape_of(text: str, span: Span) -> str:
    """What the classifier sees: kind, length, marks, neighbours and kind of words before, as ``name=value`` words."""
    kind, start, end = span
    part = text[start:end]
    marks = "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", part))))[:4].replace(" ", "_")
    near = {w.lower() for w in _WORDS.findall(text[max(0, start - 40) : start])[-5:]}
    words = "own" if near & _NEAR[kind] else "other" if near & _OTHER else "none"
    return f"{kind} {kind}:length={min(len(_digits(part)), 20) // 3} {kind}:marks={marks} {kind}:words={words}"


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation over vote patterns (n, labelers) seen ``counts`` times.

    Returns how often each labeler casts each vote (class, labeler, vote + 1),
    the share of true spans, and the probability of each pattern to be one.
    Starts from labelers that are right four times out of five.
    """
    labelers = patterns.shape[1]
    table = np.empty((2, labelers, 3))
    table[1], table[0] = [0.1, 0.5, 0.4], [0.4, 0.5, 0.1]
    share = 0.5
    for _ in range(rounds):
        chosen = table[:, np.arange(labelers), patterns + 1]
        odds = np.log(share / (1 - share)) + (np.log(chosen[1]) - np.log(chosen[0])).sum(axis=1)
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for side, weight in enumerate(((1 - true) * counts, true * counts)):
            for vote in range(3):
                # Two votes of the starting kind keep labelers with few votes in place.
                prior = ([0.4, 0.5, 0.1], [0.1, 0.5, 0.4])[side][vote]
                table[side, :, vote] = (weight @ (patterns + 1 == vote) + 2 * prior) / (weight.sum() + 2)
        share = float(np.clip((true @ counts + 1) / (counts.sum() + 2), 0.01, 0.99))
    return table, share, true


class SpanClassifier:
    """Logistic regression on the words of ``shape_of``."""

    def __init__(self, shapes: list[str], true: np.ndarray, counts: np.ndarray):
        self.places = {name: i for i, name in enumerate(sorted({w for s in shapes for w in s.split()}))}
        x = np.array([[name in s.split() for name in self.places] for s in shapes], dtype=float).reshape(len(shapes), -1)
        self.weights = np.zeros(len(self.places))
        for _ in range(25 if len(shapes) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (counts * (p - true)) + self.weights
            curve = x.T @ (x * (counts * np.maximum(p * (1 - p), 0.01))[:, None]) + np.eye(len(self.weights))
            self.weights -= np.linalg.solve(curve, slope)

    def is_personal(self, shape: str) -> bool:
        return sum(self.weights[self.places[w]] for w in shape.split() if w in self.places) > 0


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans of every document, whole texts read.

    The counts and ``base_sha256`` cover the strict patterns; ``spans`` also
    lists the places that the classifier adds.  Both are written as
    ``kind:start:end``, by kind and then by start.  NULL and empty texts have
    none; rows may repeat.
    """
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)

    def proposed(texts: list[str | None]) -> list[tuple]:
        rows = []
        for text in map(lambda t: t or "", texts):
            base = strict_spans(text)
            loose = outside(sorted(loose_spans(text), key=lambda s: s[1]), base)
            every = base + loose
            ballots = ["".join("-0+"[v + 1] for v in votes(text, s, i < len(base))) for i, s in enumerate(every)]
            rows.append([
                *(sum(s[0] == kind for s in base) for kind in KINDS), digest(base), written(base), written(loose),
                [f"{b} {shape_of(text, s)}" for b, s in zip(ballots, every)],
            ])
        return list(zip(*rows))

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    new = f"{counts}, base_sha256 string, base string, loose string, ballots array<string>"
    found = materialize(work_out(rows, ["text"], new, lambda: proposed, drop=True))
    # One row for each combination of votes and shape; their number has a bound.
    seen = found.select(F.explode("ballots").alias("ballot")).groupBy("ballot").count().orderBy("ballot").collect()
    number = np.array([r["count"] for r in seen], dtype=float)
    patterns = np.array([["-0+".index(v) - 1 for v in r["ballot"].split()[0]] for r in seen], dtype=int).reshape(-1, 4)
    true = reliabilities(patterns, number)[2] if seen else number
    classifier = SpanClassifier([r["ballot"].split(" ", 1)[1] for r in seen], true, number)

    def decided(*columns: list) -> list[list[str]]:
        spans = []
        for base, loose, ballots in zip(*columns):
            strict, more = (x.split(",") if x else [] for x in (base, loose))
            shapes = [b.split(" ", 1)[1] for b in ballots[len(strict) :]]
            every = strict + [s for s, shape in zip(more, shapes) if classifier.is_personal(shape)]
            spans.append(",".join(sorted(every, key=lambda s: (KINDS.index(s.split(":")[0]), int(s.split(":")[1])))))
        return [spans]

    return work_out(found, ["base", "loose", "ballots"], "spans string", lambda: decided, drop=True)
