"""A byte-level convolutional network that tells good text from junk.

Filters slide over the bytes of a text.  The text is covered by overlapping
chunks; each chunk keeps the strongest response of every filter, a small layer
turns those into evidence, and the evidence of all chunks is averaged into one
probability.  A filter is a table with a weight for each byte at each of its
places, so a response is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from recordkit.llm.batches import work_out

#: Half a chunk in bytes: chunks start at every half and span two.
HALF = 256
#: Bytes of a text that are worked on at once.
STRIP = 32 * HALF


@dataclass
class ByteNetwork:
    """Weights: ``filters`` (place, byte, filter), a hidden layer, and an output layer."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float

    @staticmethod
    def new(rng: np.random.Generator, filters: int = 16, width: int = 4, hidden: int = 12) -> ByteNetwork:
        return ByteNetwork(
            rng.normal(0, 0.3, (width, 256, filters)).astype(np.float32),
            rng.normal(0, filters**-0.5, (filters, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), 0.0,
        )

    def responses(self, data: np.ndarray) -> np.ndarray:
        """(..., n, filter): each filter at each of n places of data (..., n + width - 1)."""
        n = data.shape[-1] - len(self.filters) + 1
        total = self.filters[0][data[..., :n]]
        for place, table in enumerate(self.filters[1:], 1):
            total += table[data[..., place : place + n]]
        return total

    def evidence(self, peaks: np.ndarray) -> np.ndarray:
        return np.tanh(peaks @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def pair_tables(self) -> list[np.ndarray]:
        """For each two places of the filters, a table by the two bytes there: half as many sums for a long text."""
        return [(a[:, None] + b[None]).reshape(1 << 16, -1) for a, b in zip(self.filters[::2], self.filters[1::2])]

    def score(self, text: str | None, tables: list[np.ndarray]) -> float:
        """The probability that a whole text has label 1; the network reads an empty text as zero bytes."""
        data = padded(text, len(self.filters))
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        halves = []
        for start in range(0, len(data) - len(self.filters), STRIP):
            end = min(start + STRIP, len(data) - len(self.filters))
            total = tables[0].take(pairs[start:end], axis=0)
            for k, table in enumerate(tables[1:], 1):
                total += table.take(pairs[start + 2 * k : end + 2 * k], axis=0)
            halves.append(total.reshape(-1, HALF, total.shape[1]).max(axis=1))
        peaks = np.concatenate(halves)
        return float(1 / (1 + np.exp(-self.evidence(np.maximum(peaks[:-1], peaks[1:])).mean())))


def padded(text: str | None, reach: int) -> np.ndarray:
    """UTF-8 bytes with zeros up to whole halves, two at least, and ``reach`` more."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    size = max(2, -(-len(data) // HALF)) * HALF
    return np.pad(data, (0, size + reach - len(data)))


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, steps: int = 900, batch: int = 64, seed: int = 3) -> ByteNetwork:
    """Train on one random chunk of each text of each batch, by Adam on the log loss.

    One chunk in three is cut short at random, so that short texts are judged as well as long ones.
    Only the places where a filter responds most strongly get a gradient.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork.new(rng)
    width, _, count = net.filters.shape
    if not len(texts) or labels.min() == labels.max():
        net.out[:] = 0
        net.out_bias = 0.0 if not len(texts) else (4.0 if labels[0] else -4.0)
        return net
    data = [padded(t, width) for t in texts]
    chosen = weights / weights.sum()
    params = {"filters": net.filters, "hidden": net.hidden, "hidden_bias": net.hidden_bias, "out": net.out, "out_bias": np.zeros(1)}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1):
        rows = rng.choice(len(texts), batch, p=chosen)
        starts = [int(rng.integers(0, (len(data[i]) - width) // HALF - 1)) * HALF for i in rows]
        chunks = np.stack([data[i][s : s + 2 * HALF + width - 1] for i, s in zip(rows, starts)])
        for chunk in chunks[::3]:
            chunk[int(20 * (2 * HALF / 20) ** rng.random()) :] = 0
        response = net.responses(chunks)
        at = response.argmax(axis=1)
        peaks = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
        inner = np.tanh(peaks @ net.hidden + net.hidden_bias)
        error = (1 / (1 + np.exp(-(inner @ net.out + params["out_bias"][0]))) - labels[rows]) / batch
        back = error[:, None] * net.out * (1 - inner**2)
        to_peaks = back @ net.hidden.T
        grads = {"filters": np.zeros_like(net.filters), "hidden": peaks.T @ back, "hidden_bias": back.sum(0), "out": error @ inner, "out_bias": error.sum()}
        for place in range(width):
            np.add.at(grads["filters"][place], (np.take_along_axis(chunks, at + place, axis=1), np.arange(count)), to_peaks)
        rate = 0.02 * min(1.0, 3 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            params[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(params[k].dtype)
        net.out_bias = float(params["out_bias"][0])
    return net


def score_documents(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """The documents with ``score``, the probability of good quality (replacing a column of that name).

    Whole texts are read, whatever their length; NULL counts as empty.  Repeated
    rows each get the same score, and an empty table gives an empty result.
    """

    def begin() -> Callable[[list], list]:
        tables = network.pair_tables()
        return lambda texts: [[network.score(text, tables) for text in texts]]

    return work_out(documents, ["text"], "score double", begin)
