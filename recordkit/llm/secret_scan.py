"""Secrets in texts: known forms, and random strings that a tokenizer finds hard to spell.

A vocabulary built from ordinary text spells words and identifiers with few
tokens, and random strings with many.  Strings of letters and digits with few
characters per token are reported, unless they are digests of a known length
or identifiers of a known form.
"""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from recordkit.llm.batches import work_out
from recordkit.llm.spans import Span, digest, outside, written

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Strings that may be random: unbroken, with a digit and a letter.
_STRING = re.compile(r"(?<![\w+/=@.-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}(?![\w@.]\w)")
#: Unbroken runs, and the parts between their dots, colons, equals signs and slashes that may be random.
_RUN = re.compile(r"[\w+/=.:@-]{16,}")
_PART = re.compile(r"(?<![\w+@-])(?=[A-Za-z+_-]*[0-9])(?=[0-9+_-]*[A-Za-z])([A-Za-z0-9+_-]{16,}+={0,2})(?!\w)")
#: Parts in which slashes are digits of base 64; folders before them are left out.
_BASE64 = re.compile(
    r"(?<![\w+/@-])/*+(?:[A-Z]?[a-z]{2,}/++)*+(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])([A-Za-z0-9+/_-]{16,}+={0,2})(?!\w)"
)
#: The rest of an e-mail address after a part of its name.
_MAIL = re.compile(r"[\w.+-]{0,64}@\w")
#: Numbers with an exponent and time stamps, which parts may be.
_NUMBER = re.compile(r"[0-9]+(?:[eE][+-]?|T)[0-9]+Z?")
#: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex, and UUIDs.
_DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
_UUID = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
#: Words, numbers and dates joined by marks, as in file names, slugs and order numbers.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[-_/+=](?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[0-9]*")

#: The split rule of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Quick tests on the bytes of a text; most texts need no pattern search after them.
_NAMES = (b"passw", b"secret", b"token", b"api")
_HEX_RUN = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_NO_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)


def known_forms(text: str) -> list[Span]:
    """Assigned secrets of 6 or more characters, access keys of 20 or more, and hex runs of 24 or more.

    Sorted by start; at one start, in the order of ``KINDS``.
    """
    data = text.encode("utf-8", "surrogatepass")
    lower = data.lower()
    found: list[Span] = []
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in data.translate(_HEX_RUN):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


@dataclass
class TokenEfficiency:
    """Tells random strings by their characters per token under a vocabulary of byte pairs."""

    ranks: dict[bytes, int]
    least: float = 2.0
    encoding: object = field(default=None, repr=False)

    @staticmethod
    def from_file(path: str, least: float = 2.0) -> TokenEfficiency:
        with open(path, "rb") as lines:
            return TokenEfficiency({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, least)

    def is_random(self, string: str) -> bool:
        if _DIGEST.fullmatch(string) or _UUID.fullmatch(string) or _IDENTIFIER.fullmatch(string):
            return False
        if self.encoding is None:
            import tiktoken

            self.encoding = tiktoken.Encoding("strings", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return len(string) / len(self.encoding.encode_ordinary(string)) < self.least

    def spans(self, text: str) -> list[Span]:
        if not text.encode("utf-8", "surrogatepass").translate(None, _NO_DIGITS):
            return []
        found: list[Span] = []
        for run in _RUN.finditer(text):
            found += self._in_run(run[0], run.start())
        return found

    def _in_run(self, run: str, at: int) -> list[Span]:
        """The random strings of an unbroken run that starts at ``at``.

        Each part counts by itself; only strings without a part that is long
        enough count as a whole.
        """
        url = "://" in run
        parts: list[Span] = []
        found: list[Span] = []
        for pattern in (_PART,) if url else (_BASE64, _PART):
            here = [m.span(1) for m in pattern.finditer(run)]
            parts += [("random", *span) for span in here]
            likely = [(a, b) for a, b in here if not _NUMBER.fullmatch(run, a, b) and (url or not _MAIL.match(run, b))]
            found += outside([("random", a, b) for a, b in likely if self.is_random(run[a:b])], found)
        whole = outside([("random", *m.span()) for m in _STRING.finditer(run)], parts)
        found += [span for span in whole if self.is_random(run[span[1] : span[2]])]
        return [(kind, at + start, at + end) for kind, start, end in sorted(found, key=_order)]


def scan_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """The secrets of every whole text: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists all of them as ``kind:start:end``; ``base_sha256`` is the
    digest of those of known form.  Random strings count only outside known
    forms.  NULL and empty texts have none; rows may repeat.
    """
    test = TokenEfficiency.from_file(ranks_file)

    def scanned(texts: list[str | None]) -> list[tuple]:
        rows = []
        for text in texts:
            base = known_forms(text or "")
            every = sorted(base + outside(test.spans(text or ""), base), key=_order)
            rows.append([*(sum(s[0] == kind for s in every) for kind in KINDS), digest(base), written(every)])
        return list(zip(*rows))

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return work_out(rows, ["text"], f"{counts}, base_sha256 string, spans string", lambda: scanned, drop=True)


def redact_documents(documents: DataFrame, ranks_file: str, mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; texts without secrets stay as they are."""
    test = TokenEfficiency.from_file(ranks_file)

    def redacted(text: str | None) -> str | None:
        if not text:
            return text
        base = known_forms(text)
        parts, at = [], 0
        for _, start, end in sorted(base + outside(test.spans(text), base), key=_order):
            if end > at:
                parts += [text[at:start], mask] if start >= at else []
                at = end
        return "".join(parts) + text[at:]

    return work_out(documents, ["text"], "text string", lambda: lambda texts: [[redacted(text) for text in texts]]).select(*documents.columns)
