"""Words of a text: runs of characters other than blanks and the controls 9 to 13."""

from __future__ import annotations

import re
from collections.abc import Iterator

WORD = r"[^\x20\x09-\x0D]+"
_GAP = re.compile(r"[\x20\x09-\x0D]")


def word_runs(text: str, keep: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text as UTF-8 with A-Z in lower case, in runs of about ``size`` characters.

    A run starts with the last ``keep`` words of the run before, so windows of
    ``keep + 1`` words can be taken run by run.  Only one run of a very long
    text is in memory at a time.
    """
    carried: list[bytes] = []
    start = 0
    while start < len(text):
        end = len(text)
        if start + size < end and (gap := _GAP.search(text, start + size)):
            end = gap.start()
        new = text[start:end].encode("utf-8", "surrogatepass").lower().split()
        start = end
        if new:
            words = carried + new
            yield words
            carried = words[-keep:] if keep else []
