"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in few bits agree, up to a few bits,
on one of a few segments.  Every fingerprint is filed under the values of its
segments and under the values next to them, so all pairs within the distance
meet under some value, where their whole distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.batches import work_out
from recordkit.llm.words import word_runs
from recordkit.operators.components import connected_components
from recordkit.workspace import materialize

#: Under one segment value, more fingerprints than this are joined into groups without listing their pairs.
CROWD = 64


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text, repeats counted, words in ASCII lower case.

    A text of fewer words is one shingle; one without words, or NULL, gives 0.
    """
    ones, total = np.zeros(64, dtype=np.int64), 0
    short: list[bytes] = []
    digest = xxhash.xxh64_intdigest
    for words in word_runs(text or "", keep=shingle - 1):
        if len(words) < shingle:
            short = words  # the next run starts with them
            continue
        joined = b" ".join(words)
        starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        n = len(words) - shingle + 1
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), (starts[shingle:] - 1).tolist())], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(axis=0, dtype=np.int64)
        total += n
    if not total:
        return digest(b" ".join(short), 42) if short else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every document; the fingerprint's 64 bits are kept in a signed long."""

    def found(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64).view(np.int64)]

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return work_out(rows, ["text"], "fingerprint long", lambda: found, drop=True)


def _filed(points: DataFrame, distance: int, segments: int) -> DataFrame:
    """Each fingerprint under the segment values where it can meet one within ``distance``.

    With ``distance`` bits spread over the segments, one of the first
    ``distance % segments + 1`` segments differs in at most ``distance //
    segments`` bits, or one of the others in one bit fewer.  Of two values
    that differ in one bit only the smaller is filed under the other.
    """
    radius, spare = divmod(distance, segments)
    if radius > 1:
        raise ValueError("segments must be more than half of the distance")
    places = []
    for i in range(segments):
        low, high = 64 * i // segments, 64 * (i + 1) // segments
        mask = (1 << high) - (1 << low)
        mask -= (mask >> 63) << 64
        value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        reach = radius if i <= spare else radius - 1
        if reach < 0:
            continue
        places.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        if reach:
            for bit in range(low, high):
                one = F.lit((1 << bit) - ((1 << bit >> 63) << 64))
                unset = F.col("fingerprint").bitwiseAND(one) == 0
                places.append(F.when(unset, F.struct(F.lit(i).alias("segment"), value.bitwiseOR(one).alias("value"))))
    return points.select("fingerprint", F.explode(F.array(*places)).alias("at")).filter("at IS NOT NULL").select("at.*", "fingerprint")


def group_links(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` that connect exactly the points that all such links would connect.

    Walks from point to point and compares each only with those not yet
    reached, so a crowd of near copies costs one link per member.
    """
    rest, near, far = points, [], []
    while len(rest):
        open_points, rest = [rest[0]], rest[1:]
        while open_points and len(rest):
            point = open_points.pop()
            close = np.bitwise_count(rest ^ point) <= distance
            reached = rest[close]
            near.append(np.full(len(reached), point)), far.append(reached)
            open_points.extend(reached)
            rest = rest[~close]
    empty = points[:0]
    return np.concatenate([empty, *near]), np.concatenate([empty, *far])


def _links_of(filed: DataFrame, distance: int) -> DataFrame:
    def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cuts the sorted rows between groups; the last group waits for the next batch."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            last = batch.iloc[-1]
            cut = int(((batch["segment"] != last["segment"]) | (batch["value"] != last["value"])).sum())
            if cut:
                yield pd.concat([*waiting, batch.iloc[:cut]])
                waiting = []
            elif waiting and tuple(waiting[-1].iloc[-1][["segment", "value"]]) != (last["segment"], last["value"]):
                yield pd.concat(waiting)
                waiting = []
            waiting.append(batch.iloc[cut:])
        if waiting:
            yield pd.concat(waiting)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(b for b in batches if len(b)):
            points = rows["fingerprint"].to_numpy().view(np.uint64)
            segment, value = rows["segment"].to_numpy(), rows["value"].to_numpy()
            new = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (value[1:] != value[:-1])])
            sizes = np.diff(np.r_[new, len(points)])
            near, far = [points[:0]], [points[:0]]
            for start, size in zip(new[sizes > CROWD], sizes[sizes > CROWD]):
                a, b = group_links(points[start : start + size], distance)
                near.append(a), far.append(b)
            left = np.repeat(np.where(sizes > CROWD, 0, new + sizes), sizes) - np.arange(len(points))
            at, step = np.flatnonzero(left > 1), 1
            while len(at):
                a, b = points[at], points[at + step]
                close = np.bitwise_count(a ^ b) <= distance
                near.append(a[close]), far.append(b[close])
                step += 1
                at = at[left[at] > step]
            yield pd.DataFrame({"a": np.concatenate(near).view(np.int64), "b": np.concatenate(far).view(np.int64)})

    dealt = filed.repartition("segment", "value").sortWithinPartitions("segment", "value")
    return dealt.mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the least id that links lead to, the
    document's own included, and ``component`` the least fingerprint, which
    tells components apart even if ids repeat.  No pair within the distance is missed.  Copies
    share a fingerprint and count as one point, however many there are.  Rows
    may repeat; NULL ids are kept, and their component is NULL if it has no
    other.  Three segments suit some ten million different texts; with
    more, fewer texts meet by chance if ``segments`` is the whole distance
    rather than less, and each is filed more often if it is less.
    """
    marked = materialize(fingerprints(documents, shingle))
    points = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    links = _links_of(_filed(points, distance, segments), distance)
    groups = materialize(connected_components(links, "a", "b"))
    joined = points.join(groups, points["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    answers = materialize(joined.join(least, "component").select("fingerprint", "component", "component_id"))
    return marked.join(answers, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one left of each group of near duplicates: the one with the least id.

    Of repeated rows one stays.  Groups without any id keep one row too.
    """
    kept = (
        near_duplicates(documents, shingle, distance)
        .groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
        .select(F.xxhash64("first.doc_id", "first.text_hash").alias("_sh_key"))
        .distinct()
    )
    keyed = documents.withColumn("_sh_key", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    repeated = keyed.groupBy("_sh_key").agg(F.count(F.lit(1)).alias("_sh_rows"))
    chosen = keyed.join(kept.join(repeated, "_sh_key"), "_sh_key")
    single = chosen.filter("_sh_rows = 1").select(*documents.columns)
    copies = chosen.filter("_sh_rows > 1").dropDuplicates(["_sh_key"]).select(*documents.columns)
    return single.unionByName(copies)
