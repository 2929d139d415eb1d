"""Marked places in a text, as (kind, start, end) in code points with the end left out."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable

Span = tuple[str, int, int]


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    """The SHA-256 of the written spans in lower-case hex."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


class _Places:
    """Stretches of a text that are taken, kept apart and in order."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda span: span[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meet(self, start: int, end: int) -> bool:
        next_ = bisect_right(self.ends, start)
        return next_ < len(self.ends) and self.starts[next_] < end

    def add(self, start: int, end: int) -> None:
        """Takes a stretch that meets no other; quickest for the last one."""
        place = bisect_right(self.ends, start)
        self.starts.insert(place, start)
        self.ends.insert(place, end)


def outside(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans of ``found``, in order, that overlap none of ``taken`` and none before them."""
    before, own, kept = _Places(taken), _Places(), []
    for span in found:
        if not before.meet(*span[1:]) and not own.meet(*span[1:]):
            own.add(*span[1:])
            kept.append(span)
    return kept
