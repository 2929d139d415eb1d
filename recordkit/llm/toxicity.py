"""Toxic documents, found by a lexicon that tolerates misspelling and looks at the context.

The lexicon is learned from labelled texts: word beginnings that mark toxic
ones, so that inflected forms count.  It is kept as a trie.  Words run through
the intersection of the trie with a Levenshtein automaton, whose states are
worked out once, when a word first needs them.  Hits inside quotation marks or
next to words of reporting count apart from open abuse.
"""

from __future__ import annotations

from collections import Counter
from heapq import nsmallest
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from recordkit.llm.batches import work_out

MARKS = "\"'`´‘’‚‛“”„«»‹›.,;:!?¡¿()[]{}<>*#$%&|~^_=+/\\…–—-"
_QUOTES = "\"“”„«»‹›"
#: Words of reporting, in the languages of the corpus.
REPORTING = frozenset(
    "said says called calls quoted quote word term insult slur sagte nannte zitat wort "
    "dit appelé cité mot insulte dijo llamó citó palabra insulto".split()
)
#: Words on each side of a hit that tell quotation from abuse.
WINDOW = 6


class FuzzyLexicon:
    """Terms with weights; finds the one a word starts with, or the one it misspells by one edit.

    Only terms of five letters or more may be misspelled, and then by the whole word.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        # States of the automaton: sets of (trie node, edits so far).
        self.states: list[frozenset[tuple[int, int]]] = [frozenset({(0, 0)})]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[str, int]] = [{}]
        self.exact: list[str | None] = [None]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if edits == 0:
                reached.add((node, 1))  # a letter too many
                for child in children.values():
                    reached.add((child, 1))  # another letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a letter left out
        key = frozenset(reached)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            self.exact.append(next((self.ends[n] for n, edits in key if edits == 0 and self.ends[n]), None))
        self.moves[state][letter] = self.numbers[key]
        return self.numbers[key]

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, edits) for a word in lower case without marks around it."""
        state, exact = 0, None
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            exact = self.exact[state] or exact
            if not self.states[state]:
                break
        if exact:
            return exact, 0
        near = [self.ends[n] for n, _ in self.states[state] if self.ends[n]]
        # A last letter left out.
        near += [self.ends[c] for n, edits in self.states[state] if edits == 0 for c in self.children[n].values() if self.ends[c]]
        near = [t for t in near if len(t) >= 5]
        return (max(near, key=lambda t: (self.terms[t], t)), 1) if near else None


def plain_words(text: str) -> list[str]:
    return [w.strip(MARKS) for w in text.lower().split()]


def learn_terms(texts: list[str], labels: np.ndarray, least: float = 20.0) -> dict[str, float]:
    """Word beginnings of 3 to 10 letters that toxic texts have far more often, with their log odds.

    ``least`` is the likelihood-ratio statistic that a term needs.  Of two terms
    of which one starts with the other, the more telling one stays.
    """
    counts = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        counts[label].update({w[:n] for w in set(plain_words(text)) for n in range(3, min(10, len(w)) + 1)})
    total = np.array([max(1, (labels == 0).sum()), max(1, (labels == 1).sum())])
    found = []
    for term, toxic in counts[1].items():
        clean = counts[0][term]
        if toxic < 3 or toxic / total[1] < 2 * clean / total[0]:
            continue
        share = (toxic + clean) / total.sum()
        gain = 2 * sum(n * np.log(n / (t * share)) for n, t in ((toxic, total[1]), (clean, total[0])) if n)
        if gain >= least:
            found.append((gain, len(term), term, float(np.log((toxic + 0.5) / (total[1] + 1)) - np.log((clean + 0.5) / (total[0] + 1)))))
    terms: dict[str, float] = {}
    stems: set[str] = set()
    for _, _, term, odds in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
        if term not in stems and not any(term[:n] in terms for n in range(3, len(term))):
            terms[term] = odds
            stems.update(term[:n] for n in range(3, len(term) + 1))
    return terms


class ToxicityModel:
    """A lexicon and the weights of what it finds in a text."""

    def __init__(self, terms: dict[str, float], weights: np.ndarray | None = None):
        self.lexicon = FuzzyLexicon(terms)
        self.weights = np.array([-3.0, 1.0, 0.5, -0.5, 0.0]) if weights is None else weights
        self.clean: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def _hits(self, words: list[str]) -> dict[str, tuple[str, int]]:
        """What the words hit in the lexicon; words seen before aren't looked up again."""
        found = {}
        for word in set(words) - self.clean:
            hit = self.hits.get(word) or self.lexicon.find(word.strip(MARKS))
            if hit:
                found[word] = self.hits[word] = hit
            elif len(word) <= 64:
                self.clean.add(word)
        return found

    def features(self, text: str | None) -> np.ndarray:
        """One; evidence from exact, misspelled and quoted terms; the logarithm of the length."""
        if len(self.clean) + len(self.hits) > 400_000:
            self.clean.clear()
            self.hits.clear()
        words = (text or "").lower().split()
        found = self._hits(words)
        hits = [(i, found[w]) for i, w in enumerate(words) if w in found] if found else []
        best: dict[str, tuple[int, float]] = {}
        for i, (term, edits) in hits:
            place = 3 if self._quoted(words, i) else 2 if edits else 1
            best[term] = min(best.get(term, (9, 0.0)), (place, self.lexicon.terms[term]))
        out = np.array([1.0, 0.0, 0.0, 0.0, np.log1p(len(words)) / 5])
        for place, weight in best.values():
            out[place] += weight
        return np.minimum(out, 20.0)

    @staticmethod
    def _quoted(words: list[str], at: int) -> bool:
        """Whether a quotation opens before the word and closes after it, or a word of reporting is near."""
        before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
        opens = any(w[:1] in _QUOTES for w in [*before, words[at]]) and any(w.rstrip(".,;:!?")[-1:] in _QUOTES for w in [words[at], *after])
        return opens or any(w.strip(MARKS) in REPORTING for w in before + after)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def without_copies(texts: list[str], labels: np.ndarray, sketch: int = 16, alike: float = 0.7) -> np.ndarray:
    """Places of texts that are no near copies of an earlier one with the same label.

    Near copies would pass for many witnesses of the same words.  Texts are
    compared by the ``sketch`` least hashes of their three-word shingles, of
    which copies share at least the part ``alike``.
    """
    kept: list[int] = []
    holders: dict[tuple[int, int], list[int]] = {}
    for i, (text, label) in enumerate(zip(texts, labels)):
        words = text.encode("utf-8", "surrogatepass").lower().split()
        least = nsmallest(sketch, {crc32(b" ".join(words[j : j + 3])) for j in range(max(1, len(words) - 2))})
        shared = Counter(k for h in least for k in holders.get((label, h), ()))
        if not shared or max(shared.values()) < alike * len(least):
            kept.append(i)
            for h in least:
                holders.setdefault((label, h), []).append(i)
    return np.array(kept, dtype=int)


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Learn the lexicon from all texts and the weights from lexicons that did not see the text at hand."""
    single = without_copies(texts, labels)
    texts, labels, weights = [texts[i] for i in single], labels[single], weights[single] / (weights.mean() if len(weights) else 1)
    half = np.arange(len(texts)) % 2
    features = np.zeros((len(texts), 5))
    for part in (0, 1):
        seen, rest = np.flatnonzero(half != part), np.flatnonzero(half == part)
        model = ToxicityModel(learn_terms([texts[i] for i in seen], labels[seen]))
        for i in rest:
            features[i] = model.features(texts[i])
    model = ToxicityModel(learn_terms(texts, labels))
    # Newton steps for the logistic loss, held near the starting weights where texts say little.
    start = w = model.weights
    for _ in range(30 if texts else 0):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weights * (p - labels)) + (w - start)
        curve = features.T @ (features * (weights * np.maximum(p * (1 - p), 0.01))[:, None]) + np.eye(5)
        w = w - np.linalg.solve(curve, slope)
    model.weights = w
    return model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score``, the probability that a text is toxic (replacing a column of that name).

    Whole texts are read, whatever their length; NULL counts as empty.  Repeated
    rows each get the same score, and an empty table gives an empty result.
    """
    return work_out(documents, ["text"], "score double", lambda: lambda texts: [[model.score(text) for text in texts]])
