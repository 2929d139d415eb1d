"""Mix text sources to target weights.

The documents of a source are laid end to end and cut into blocks of a fixed
number of words.  The mix is a sequence of slots, dealt out over output
shards; every shard draws how many of its slots each source fills, and a
pseudorandom permutation of the source's blocks says which block fills which
slot.  Slots and blocks then meet in one join on source and block index.

Nothing depends on how rows are partitioned: a shard works out its own draw
from the seed, so a lost task repeats it and reruns give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.words import WORD

_SLOTS = "_mx_source int, _mx_block long, shard long, slot long, round int, _mx_limit long"


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its own size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    rest, free = float(sum(sizes)), list(range(len(sizes)))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def permuted(index: np.ndarray, n: int, key: Sequence[int]) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 applied to ``index``.

    A four-round Feistel network permutes the next power of four; numbers that
    land outside are sent through it again until they fall inside.
    """
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(list(key)).integers(1, 2**62, size=(4, 2), dtype=np.uint64) | np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for multiply, add in keys:
            mixed = (right + add) * multiply
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(7)) & mask
        return left << np.uint64(half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _divide(slots: np.ndarray, wanted: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``wanted`` slots, drawn from all at random, belong to each source; never more than it has."""
    total = int(slots.sum())
    if total < 1_000_000_000:  # as far as numpy draws without replacement
        return rng.multivariate_hypergeometric(slots, wanted, method="marginals")
    part = np.zeros_like(slots)
    while short := wanted - int(part.sum()):
        left = slots - part
        part += np.minimum(rng.multinomial(short, left / left.sum()), left)
    return part


def shard_draw(slots: np.ndarray, shard: int, shards: int, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(slots of each source before this shard, slots of each source in it).

    The counts of a shard are a multinomial draw given the totals of the whole
    mix: halving the range of shards again and again splits the totals at
    random, so every shard finds its own counts and offsets in a few steps.
    """
    before, here = np.zeros_like(slots), slots.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _divide(here, (middle - low) * size, np.random.default_rng([seed, low, high]))
        if shard < middle:
            here, high = left, middle
        else:
            before, here, low = before + left, here - left, middle
    return before, here


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    block_words: int = 1024,
    shard_slots: int = 4096,
    rows_per_lane: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """The documents with what the mix takes from each.

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    the words of the whole corpus by them; no source gives more than ``most``
    times its own words.  Adds (and replaces, should the documents have columns
    of these names):

    * ``size``: words in the text, 0 for NULL; ``source_size``: in its source;
    * ``target``: words that its source should give;
    * ``takes``: where they go, an array of (round, first_word, words, shard,
      slot), NULL if the mix takes none.  A document is taken once a round.

    Each source gives its target, rounded to a word.  Repeated rows are
    documents of their own; an empty table gives an empty result.  One row per
    source reaches the driver.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("size", "source_size", "target", "takes")]
    sized = documents.select(
        *kept,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("_mx_tie"),
    )
    sources = sorted(
        ((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    sizes = [n for _, n in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], most)
    plan = _SourcePlan(sizes, targets, most, block_words, shard_slots, seed)
    by_source = spark.createDataFrame(
        [(i, s, n, t) for i, ((s, n), t) in enumerate(zip(sources, targets))],
        "_mx_source int, _mx_name string, source_size long, target double",
    )

    # Words before each document in its source: a running sum within lanes of a
    # source, and one over the lanes' sums, so that a large source fills many tasks.
    lanes = max(1, -(-sized.count() // rows_per_lane))
    sized = sized.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_mx_name"))).withColumn(
        "_mx_lane", F.pmod(F.xxhash64("doc_id", "_mx_tie"), F.lit(lanes))
    )
    earlier = Window.partitionBy("_mx_source").orderBy("_mx_lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = (
        sized.groupBy("_mx_source", "_mx_lane").agg(F.sum("size").alias("_mx_n"))
        .select("_mx_source", "_mx_lane", F.coalesce(F.sum("_mx_n").over(earlier), F.lit(0)).alias("_mx_offset"))
    )
    within = Window.partitionBy("_mx_source", "_mx_lane").orderBy("doc_id", "_mx_tie").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        sized.withColumn("_mx_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(lane_starts, ["_mx_source", "_mx_lane"])
        .withColumn("_mx_start", F.when(F.col("size") > 0, F.col("_mx_offset") + F.col("_mx_before")))
        .drop("_mx_before", "_mx_offset", "_mx_lane", "_mx_tie", "_mx_name")
    )

    start, end, length = F.col("_mx_start"), F.col("_mx_start") + F.col("size"), F.lit(block_words)
    floor = F.col("_mx_block") * length
    pieces = (
        laid.filter(start.isNotNull())
        .select("_mx_source", "_mx_start", "size", F.explode(F.expr(
            f"sequence(_mx_start div {block_words}, (_mx_start + size - 1) div {block_words})")).alias("_mx_block"))
        .select(
            "_mx_source", "_mx_start", "_mx_block",
            F.greatest(floor - start, F.lit(0)).alias("first_word"),
            F.greatest(start - floor, F.lit(0)).alias("_mx_from"),
            F.least(end - floor, length).alias("_mx_to"),
        )
    )
    slots = spark.range(plan.shards).mapInPandas(plan.slots, _SLOTS)
    takes = (
        pieces.join(slots, ["_mx_source", "_mx_block"])
        .withColumn("words", F.least("_mx_to", "_mx_limit") - F.col("_mx_from"))
        .filter(F.col("words") > 0)
        .groupBy("_mx_source", "_mx_start")
        .agg(F.sort_array(F.collect_list(F.struct("round", "first_word", "words", "shard", "slot"))).alias("takes"))
    )
    return laid.join(takes, ["_mx_source", "_mx_start"], "left").select(*kept, "size", "source_size", "target", "takes")


class _SourcePlan:
    """How many slots each source fills, and the slots of any shard."""

    def __init__(self, sizes, targets, most, block_words, shard_slots, seed):
        self.size, self.seed, self.words = shard_slots, seed, block_words
        self.full = [n // block_words for n in sizes]
        self.tail = [n % block_words for n in sizes]
        self.count, self.last = [], []
        for n, target, full in zip(sizes, targets, self.full):
            wanted = min(int(target + 0.5), int(most * n))
            rounds, rest = divmod(wanted, n) if n else (0, 0)
            blocks = -(-n // block_words)
            self.count.append(rounds * blocks + -(-rest // block_words))
            self.last.append(rest - (-(-rest // block_words) - 1) * block_words if rest else block_words)
        self.shards = -(-sum(self.count) // shard_slots)

    def slots(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.array(self.count, dtype=np.int64)
        for batch in batches:
            for shard in batch["id"]:
                before, here = shard_draw(counts, int(shard), self.shards, self.size, self.seed)
                rows = [self._of_source(i, int(before[i]), int(here[i])) for i in np.flatnonzero(here)]
                out = pd.concat(rows, ignore_index=True)
                places = np.random.default_rng([self.seed, int(shard)]).permutation(len(out))
                yield out.assign(shard=int(shard), slot=places)[["_mx_source", "_mx_block", "shard", "slot", "round", "_mx_limit"]]

    def _of_source(self, i: int, first: int, n: int) -> pd.DataFrame:
        """Slots first..first+n-1 of a source: its full blocks in a new order each round, then the short one."""
        full, blocks = self.full[i], self.full[i] + (self.tail[i] > 0)
        number = np.arange(first, first + n)
        rounds, index = number // blocks, number % blocks
        block = np.full(n, full, dtype=np.int64)
        for r in np.unique(rounds):
            here = (rounds == r) & (index < full)
            block[here] = permuted(index[here], full, (self.seed, i, int(r)))
        limit = np.where(number == self.count[i] - 1, self.last[i], self.words)
        return pd.DataFrame({"_mx_source": i, "_mx_block": block, "round": rounds, "_mx_limit": limit})


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and round, holding the words taken.

    Takes what ``mix_sources`` returns and gives back the documents' own
    columns.  A document that a round takes whole keeps its exact text; of
    others the text keeps the taken words with the blanks that follow them.
    """
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "takes")]
    parts = [F.col(f"takes.{name}").alias(f"_mx_{name}") for name in ("round", "first_word", "words")]
    taken = mixed.filter(F.col("takes").isNotNull()).select(*columns, F.col("size").alias("_mx_size"), *parts)
    return taken.mapInArrow(_cut_rounds, mixed.select(*columns).schema)


def _cut_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts = [], []
        names = [name for name in batch.schema.names if not name.startswith("_mx_")]
        place = next(i for i, name in enumerate(names) if name.lower() == "text")
        values = [batch.column(c).to_pylist() for c in (names[place], "_mx_size", "_mx_round", "_mx_first_word", "_mx_words")]
        for at, (text, size, *takes) in enumerate(zip(*values)):
            rounds, firsts, words = map(np.array, takes)
            starts = None
            for r in np.unique(rounds):
                chosen = rounds == r
                if words[chosen].sum() == size:
                    texts.append(text)
                else:
                    if starts is None:
                        starts = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
                    texts.append("".join(text[starts[a] : starts[a + n]] for a, n in zip(firsts[chosen], words[chosen])))
                rows.append(at)
        out = batch.select(names).take(pa.array(rows, pa.int64()))
        yield out.set_column(place, names[place], pa.array(texts, pa.string()))
