"""SentencePiece encoding by a max-plus scan, and decoding.

Merging pieces in order of score leads to the one segmentation in which every
two neighbours would stay apart if merged alone.  So encoding is a search for a
path: a step from one piece to the next scores 0 if the two are stable next to
each other and minus infinity if they aren't, and the best path is the encoding.

Very long texts are cut into chunks at fixed places, whatever stands there.
Each chunk turns into a small matrix: for every piece that may lie across its
start and every piece that may lie across its end, the best score in between.
Max-plus products of the matrices tell which pieces really lie across the cuts,
and then every chunk finds its own path.  Chunks are spread over tasks.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

#: One more than the greatest code point.
CODES = 0x110000

#: Words of up to so many known characters are searched together.
SHORT = 64

#: The most words searched at once, which bounds the arrays.
TOGETHER = 8_000

#: A piece that lies across a cut or ends at it: its start and end, counted from the cut.
State = tuple[int, int]
#: Best scores between states at two cuts; pairs that aren't there score minus infinity.
Matrix = dict[tuple[State, State], float]

NEVER = float("-inf")


def combine(left: Matrix, right: Matrix) -> Matrix:
    """The max-plus product of the matrices of two chunks in a row."""
    onward: dict[State, list[tuple[State, float]]] = {}
    for (middle, end), score in right.items():
        onward.setdefault(middle, []).append((end, score))
    out: Matrix = {}
    for (start, middle), score in left.items():
        for end, more in onward.get(middle, []):
            out[start, end] = max(out.get((start, end), NEVER), score + more)
    return out


class Spelling:
    """What the pieces stand for; all that decoding needs of a model."""

    def __init__(self, spelled: list[bytes]):
        #: The bytes of all pieces, and where each piece has its own.
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(x) for x in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the mark U+2581 comes back as a blank."""
        parts = []
        for at in range(0, len(ids), 1 << 18):
            some = ids[at : at + (1 << 18)]
            lengths = self.lengths[some]
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[some] - ends + lengths, lengths) + np.arange(ends[-1])
            parts.append(self.letters[places].tobytes())
        return b"".join(parts).decode("utf-8", "replace")[1:]


class PieceModel:
    """Pieces and merge scores of a SentencePiece BPE model file without text normalisation.

    Words are remembered while they take about ``most`` bytes; so are pairs of pieces.
    """

    def __init__(self, model_file: str, most: int = 24 << 20):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        bytes_at = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        self.byte_ids = [bytes_at.get(b, model.unk_id()) for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.edges = {piece: edges for piece in self.ids if (edges := self._edges(piece))}
        long_pieces = [p for p in self.ids if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in long_pieces) or any("\n" in p for p in long_pieces):
            raise ValueError("the model has pieces that run across words or lines")
        #: No piece joins what these words hold with what stands around them.
        self.word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        self.letters_known = {p for p in self.ids if len(p) == 1}
        self._number_beginnings()
        self._number_merges()
        self.stable: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes, self.most = 0, most
        spelled = [b""] * len(every)
        for piece, i in self.ids.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for b, i in bytes_at.items():
            spelled[i] = bytes([b])
        self.spelling = Spelling(spelled)

    def _number_beginnings(self) -> None:
        """Numbers whatever a piece begins with, so that arrays can be searched for pieces one character at a time."""
        self.beginnings = ["", *sorted({piece[:n] for piece in self.edges for n in range(1, len(piece) + 1)}, key=len)]
        numbers = {beginning: i for i, beginning in enumerate(self.beginnings)}
        #: Steps from one beginning to the next longer one, which has the number of the step plus one.
        self.steps = pd.Index([numbers[b[:-1]] * CODES + ord(b[-1]) for b in self.beginnings[1:]], dtype="int64")
        self.whole = np.array([b in self.edges for b in self.beginnings])
        self.numbered_ids = np.array([self.ids.get(b, 0) for b in self.beginnings], dtype=np.int32)

    def _number_merges(self) -> None:
        """Lays out the parts at the ends of all numbered pieces, and what two parts merge into, as arrays."""
        parts = {part: i for i, part in enumerate({part for edges in self.edges.values() for side in edges for part, _ in side})}
        self.parts = len(parts)

        def laid_out(side: int) -> tuple[np.ndarray, ...]:
            ends = [self.edges[b][side] if b in self.edges else [] for b in self.beginnings]
            counts = np.array([len(x) for x in ends])
            numbers, scores = zip(*((parts[part], score) for x in ends for part, score in x))
            return np.cumsum(counts) - counts, counts, np.array(numbers), np.array(scores)

        self.left_parts, self.right_parts = laid_out(0), laid_out(1)
        merges = {
            parts[piece[:n]] * self.parts + parts[piece[n:]]: score
            for piece, score in self.scores.items() for n in range(1, len(piece)) if piece[:n] in parts and piece[n:] in parts
        }
        self.merges = pd.Index(list(merges), dtype="int64")
        #: The last score is for parts that don't merge, which the index finds at -1.
        self.merge_scores = np.array([*merges.values(), NEVER])

    @cached_property
    def pairs(self) -> np.ndarray:
        """Pairs of numbered pieces met lately, each times two, plus one if they are stable."""
        return np.full(1 << 20, -1)

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The parts that stand at the left and the right end while the piece is merged from its characters.

        Each comes with the score of the merge that swallows it.  None if the
        characters merge into something else.
        """
        parts = list(piece)
        left, right = [(parts[0], NEVER)], [(parts[-1], NEVER)]
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            scores = [self.scores.get(x, NEVER) for x in joined]
            score = max(scores)
            if score == NEVER:
                return None
            best = scores.index(score)
            parts[best : best + 2] = [joined[best]]
            for end, part in ((left, parts[0]), (right, parts[-1])):
                if end[-1][0] != part:
                    end[-1] = end[-1][0], score
                    end.append((part, NEVER))
        return left, right

    def _stable(self, left: str, right: str) -> bool:
        """Whether no merge joins the end of one piece to the start of the next before they are whole."""
        pair = left, right
        known = self.stable.get(pair)
        if known is None:
            ends = self.edges[left][1] if left in self.edges else [(left, NEVER)]
            starts = self.edges[right][0] if right in self.edges else [(right, NEVER)]
            known = self.stable[pair] = not any(
                (score := self.scores.get(a + b, NEVER)) > a_ends and score >= b_ends and score > NEVER
                for a, a_ends in ends for b, b_ends in starts
            )
        return known

    def _paths(self, text: str, begin: int, before: str, stop: int) -> dict[int, int]:
        """Where the last piece starts on the path from ``begin`` to each later place.

        Pieces start before ``stop`` and may end after it; ``before`` is the piece that ends at ``begin``.
        """
        last: dict[int, int] = {begin: begin - len(before)}
        edges, stable, longest = self.edges, self._stable, self.longest
        for end in range(begin + 1, min(len(text), stop + longest - 1) + 1):
            for start in range(max(begin, end - longest), min(end, stop)):
                piece = text[start:end]
                if (piece in edges or end - start == 1) and start in last:
                    at = last[start]
                    if at == start or stable(text[at:start], piece):
                        last[end] = start
                        break
        return last

    def _ids(self, pieces: Iterable[str]) -> bytes:
        ids = array("i")
        for piece in pieces:
            known = self.ids.get(piece)
            ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")) if known is None else ids.append(known)
        return ids.tobytes()

    def _spell(self, text: str, last: dict[int, int], begin: int, end: int) -> bytes:
        pieces = []
        while end > begin:
            pieces.append(text[last[end] : end])
            end = last[end]
        return self._ids(reversed(pieces))

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stable`` for arrays of numbered pieces; with nothing on its left, every piece is stable."""
        (left_at, left_count, left_part, left_until), (right_at, right_count, right_part, right_until) = self.right_parts, self.left_parts
        many = left_count[left] * right_count[right]
        pair = np.repeat(np.arange(len(left)), many)
        row, column = np.divmod(np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many), right_count[right][pair])
        a, b = left_at[left][pair] + row, right_at[right][pair] + column
        score = self.merge_scores[self.merges.get_indexer(left_part[a] * self.parts + right_part[b])]
        joined = (score > left_until[a]) & (score >= right_until[b]) & (score > NEVER)
        return np.bincount(pair[joined], minlength=len(left)) == 0

    def _all_stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_compare`` that remembers the pairs met lately."""
        pairs = left * len(self.beginnings) + right
        slots = pairs * 0x9E3779B1 >> 32 & len(self.pairs) - 1
        found = self.pairs[slots]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            found[new] = pairs[new] * 2 + self._compare(left[new], right[new])
            self.pairs[slots[new]] = found[new]
        return found & 1 == 1

    def _pieces_in(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths and numbers of all pieces in the characters; ``ends`` says where the word of each character ends."""
        at, number = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
        found = []
        for size in range(1, self.longest + 1):
            number = self.steps.get_indexer(number * CODES + codes[at + size - 1]) + 1
            at, number = at[number > 0], number[number > 0]
            whole = self.whole[number]
            found.append((at[whole], np.full(whole.sum(), size), number[whole]))
            more = at + size < ends[at]
            at, number = at[more], number[more]
        starts, sizes, numbers = map(np.concatenate, zip(*found))
        return starts, sizes, numbers

    def _of_short_words(self, words: list[str]) -> list[bytes]:
        """The paths through many words at once, one more character of all words at a time."""
        sizes = np.array([len(word) for word in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.int32).astype(np.int64)
        word_ends = np.cumsum(sizes)
        starts, lengths, pieces = self._pieces_in(codes, np.repeat(word_ends, sizes))
        # A word of n characters has n + 1 places where pieces may start or end.
        first = word_ends - sizes + np.arange(len(words))
        word = np.repeat(np.arange(len(words)), sizes)[starts]
        begins = starts + word
        ends = begins + lengths
        reach = (ends - first[word]).astype(np.uint8)
        order = np.argsort(reach, kind="stable")
        begins, ends, pieces = begins[order], ends[order], pieces[order]
        last, origin = np.full(len(codes) + len(words), -1), np.zeros(len(codes) + len(words), dtype=np.int64)
        last[first] = 0
        limits = np.cumsum(np.bincount(reach))
        for low, high in zip(limits, limits[1:]):
            before = last[begins[low:high]]
            good = np.flatnonzero(before >= 0)
            good = low + good[self._all_stable(before[good], pieces[low:high][good])]
            last[ends[good]], origin[ends[good]] = pieces[good], begins[good]
        used = np.zeros(len(last), dtype=bool)
        at = first + sizes
        while len(at):
            used[at] = True
            at = origin[at]
            at = at[last[at] > 0]
        ids = self.numbered_ids[last[used]].tobytes()
        stops = (np.add.reduceat(used, first, dtype=np.int64).cumsum() * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _learn(self, words: set[str]) -> None:
        """Remembers the ids of words."""
        short = []
        new = words.difference(self.known)
        # What Python takes for a word, its ids and their place in the dictionary.
        self.known_bytes += sum(240 + 4 * len(word) for word in new)
        for word in new:
            if len(word) <= SHORT and self.letters_known.issuperset(word):
                short.append(word)
            else:
                self.known[word] = self._spell(word, self._paths(word, 0, "", len(word)), 0, len(word))
        for at in range(0, len(short), TOGETHER):
            some = short[at : at + TOGETHER]
            self.known.update(zip(some, self._of_short_words(some)))

    def _of_words(self, texts: list[str]) -> list[bytes]:
        """The ids of texts in which no piece runs across the ends."""
        if self.known_bytes > self.most:
            self.known.clear()
            self.known_bytes = 0
        if 256 * len(self.stable) > self.most:
            self.stable.clear()
        words = [self.word.findall(text) for text in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, some)) for some in words]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.frombuffer(ids, dtype=np.int32) for ids in self._of_words([marked(text) if text else "" for text in texts])]

    def _word_starts(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """The first and last place where a word starts, from ``low`` to before ``high``."""
        first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, low, high)
        if not first:
            return None
        last = high - 1
        while text[last] != SPACE or text[last - 1] == SPACE:
            last -= 1
        return first.start(), last

    def matrix(self, text: str, begin: int, end: int) -> Matrix:
        """Which pieces across ``begin`` lead to which pieces across ``end``.

        ``text`` reaches ``longest`` characters beyond both, or to its own ends.
        """
        if begin == 0:
            entries = [(0, 0)]
        else:
            entries = [
                (a, b) for a in range(max(-self.longest, -begin), 0) for b in range(min(a + self.longest, len(text) - begin) + 1)
                if b - a == 1 or text[begin + a : begin + b] in self.edges
            ]
        exits = lambda last: [(a - end, b - end) for b, a in last.items() if b >= end > a and (end < len(text) or b == end)]
        words = self._word_starts(text, begin + self.longest, end)
        out: Matrix = {}
        after = exits(self._paths(text, words[1], "", end)) if words else []
        for a, b in entries:
            piece = text[begin + a : begin + b]
            last = self._paths(text, begin + b, piece, words[0] if words else end)
            for state in (after if words[0] in last else []) if words else exits(last):
                out[(a, b), state] = 0.0
        return out

    def between(self, text: str, begin: int, end: int, entry: State, exit_: State) -> bytes:
        """Ids of the pieces after ``entry`` up to and with ``exit_``."""
        start, stop = begin + entry[1], end + exit_[1]
        piece = text[begin + entry[0] : start]
        words = self._word_starts(text, start, end)
        if not words:
            last = self._paths(text, start, piece, end)
            return self._spell(text, last, start, stop)
        first, final = words
        head = self._spell(text, self._paths(text, start, piece, first), start, first)
        return head + self._of_words([text[first:final]])[0] + self._spell(text, self._paths(text, final, "", end), final, stop)


def marked(text: str) -> str:
    """The text as pieces spell it: a mark in front and for every blank."""
    return SPACE + text.replace(" ", SPACE)


def best_states(matrices: list[Matrix]) -> list[State]:
    """The states at all cuts on the best path: one more than there are chunks."""
    totals = list(accumulate(matrices, combine))
    (_, state), _ = max(totals[-1].items(), key=lambda x: x[1])
    states = [state]
    for i in range(len(matrices) - 1, 0, -1):
        before = {middle: score for (_, middle), score in totals[i - 1].items()}
        state = max((m for m, e in matrices[i] if e == state and m in before), key=lambda m: before[m] + matrices[i][m, state])
        states.append(state)
    return [*states, (0, 0)][::-1]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts: only one part's texts and ids are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _lists(ids: list[np.ndarray]) -> pa.Array:
    return pa.array(ids, pa.list_(pa.int32()))


def encode_documents(documents: DataFrame, model_file: str, chunk: int = 32_768) -> DataFrame:
    """(doc_id, ids) of every document: the ids that SentencePiece gives its text.

    Texts over ``chunk`` characters are encoded in chunks by many tasks; their
    ids are the same.  NULL and empty texts have no ids.  Rows may repeat and
    ids may be NULL.
    """
    model = PieceModel(model_file)
    margin = model.longest + 1
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = batch.column("text").to_pylist()
            yield _batch(doc_id=batch.column("doc_id"), ids=_lists(model.encode([text or "" for text in texts])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks with enough text around them for any piece that lies across their ends."""
        for batch in _slices(batches, 1):
            text, key = marked(batch.column("text")[0].as_py()), batch.column("key")
            for k, begin in enumerate(range(0, len(text), chunk)):
                low, high = max(0, begin - margin), min(len(text), begin + chunk + margin)
                numbers = {"k": k, "begin": begin - low, "end": min(begin + chunk, len(text)) - low}
                yield _batch(key=key, **{name: pa.array([n], pa.int32()) for name, n in numbers.items()}, text=pa.array([text[low:high]]))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 8):
            found = [model.matrix(row["text"], row["begin"], row["end"]) for row in batch.to_pylist()]
            cells = pa.array([[[*a, *b] for a, b in m] for m in found], pa.list_(pa.list_(pa.int32())))
            yield _batch(key=batch.column("key"), k=batch.column("k"), cells=cells, scores=pa.array([list(m.values()) for m in found], pa.list_(pa.float64())))

    def choose(chunks: pd.DataFrame) -> pd.DataFrame:
        """The pieces across the cuts of one text, from a few numbers for each of its chunks."""
        chunks = chunks.sort_values("k")
        states = best_states([
            {((a, b), (c, d)): score for (a, b, c, d), score in zip(cells, scores)}
            for cells, scores in zip(chunks["cells"], chunks["scores"])
        ])
        return chunks[["key", "k"]].assign(entry=[list(s) for s in states[:-1]], exit=[list(s) for s in states[1:]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 8):
            found = [
                np.frombuffer(model.between(row["text"], row["begin"], row["end"], tuple(row["entry"]), tuple(row["exit"])), dtype=np.int32)
                for row in batch.to_pylist()
            ]
            yield _batch(key=batch.column("key"), k=batch.column("k"), ids=_lists(found))

    long_rows = rows.filter(is_long).withColumn("key", F.xxhash64("doc_id", "text"))
    texts = long_rows.groupBy("key").agg(F.min("text").alias("text"))
    chunks = texts.mapInArrow(cut, "key long, k int, begin int, end int, text string").repartition("key", "k")
    small = chunks.mapInArrow(matrices, "key long, k int, cells array<array<int>>, scores array<double>")
    states = small.groupBy("key").applyInPandas(choose, "key long, k int, entry array<int>, exit array<int>")
    parts = chunks.join(states, ["key", "k"]).mapInArrow(finish, "key long, k int, ids array<int>")
    joined = parts.groupBy("key").agg(F.flatten(F.sort_array(F.collect_list(F.struct("k", "ids"))).ids).alias("ids"))
    return rows.filter(~is_long).mapInArrow(whole, "doc_id long, ids array<int>").unionByName(
        long_rows.select("doc_id", "key").join(joined, "key").select("doc_id", "ids")
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text): the text that the ids of each document stand for; empty where there are none."""
    spelling = PieceModel(model_file).spelling

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = batch.column("ids")
            texts = [spelling.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid and len(row) else "" for row in ids]
            yield _batch(doc_id=batch.column("doc_id"), ids=ids, text=pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
