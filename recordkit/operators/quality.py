"""Data-quality jobs: address estimates, identity clusters and near-duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.functions.text import email_key
from recordkit.operators.components import connected_components
from recordkit.operators.skew import balanced_join
from recordkit.schemas import PROFILE_KEY
from recordkit.workspace import materialize

KEY = PROFILE_KEY


def distinct_email_estimate(profiles: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct lower-cased e-mails (HyperLogLog++), and the exact row count."""
    return profiles.agg(
        F.approx_count_distinct(email_key("employee_email"), relative_error).cast("double").alias("distinct_emails"),
        F.count(F.lit(1)).cast("long").alias("exact_rows"),
    )


def hot_emails(changes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Addresses drawing at least ``min_share`` of all write requests, with their counts.

    The per-address count is a partial aggregate: each task combines its own
    rows first, so a hot address costs one row per task in the shuffle.
    """
    total = changes.count()
    threshold = min_share * total
    counts = (
        changes.select(email_key("key_email").alias("email_key"))
        .filter(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).cast("double").alias("est_requests"))
    )
    return counts.filter(F.col("est_requests") >= F.lit(threshold))


def identity_links(profiles: DataFrame) -> DataFrame:
    """(employee_id, attr): one row per non-empty e-mail (lower-cased) and PAN (upper-cased)."""
    emails = profiles.select(KEY, F.concat(F.lit("e:"), email_key("employee_email")).alias("attr")).filter(
        F.col("employee_email").isNotNull() & (F.col("employee_email") != "")
    )
    pans = profiles.select(KEY, F.concat(F.lit("p:"), F.upper("employee_pan")).alias("attr")).filter(
        F.col("employee_pan").isNotNull() & (F.col("employee_pan") != "")
    )
    return emails.unionByName(pans)


def identity_clusters(profiles: DataFrame) -> DataFrame:
    """Connected components of profiles linked by shared e-mail or PAN.

    Each profile is linked to the least profile that shares one of its
    attributes; the components of those links are the clusters, found in
    rounds that grow with the logarithm of the longest chain.  Attributes held
    by a large share of profiles are joined with salting.
    """
    attributes = materialize(identity_links(profiles))
    first = attributes.groupBy("attr").agg(F.min(KEY).alias("first"))
    links = balanced_join(attributes, first, F.col("attr"), first["attr"], "inner", left_spread=F.col(KEY)).select(KEY, "first")
    groups = connected_components(links, KEY, "first").withColumnRenamed("node", KEY)
    return profiles.select(KEY).join(groups, KEY, "left").select(KEY, F.coalesce("component", KEY).alias("cluster_id"))


def _normalised_name_address(profiles: DataFrame) -> DataFrame:
    raw = F.concat_ws(" ", F.lower(F.coalesce("employee_username", F.lit(""))), F.lower(F.coalesce("employee_address", F.lit(""))))
    squeezed = F.regexp_replace(F.regexp_replace(raw, r"(?U)\s+", " "), r"^ | $", "")
    return profiles.select(KEY, squeezed.alias("s"))


def shingles(s) -> Column:
    """The distinct 3-character substrings of a string."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(s) - F.lit(2)), lambda i: F.substring(s, i, 3)))


def _digits(n) -> Column:
    """How many binary digits a whole number has."""
    return F.length(F.bin(n))


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (ta < tb) of texts (tid, s) whose shingle sets may have Jaccard >= threshold; no such pair is missing.

    Two such sets of a and b shingles differ in at most (1 - threshold) / (1 + threshold) * (a + b)
    of them.  With all shingles dealt to one part more than that, the sets agree on a whole part, and
    parts are what they are joined on.  The number of parts follows from the binary digits of a set's
    size; a set that may match larger ones with more digits is dealt to their parts too.

    Of the 64 bits of ``odd``, each tells whether an odd number of shingles falls on it.  A shingle that
    only one of two sets has flips one bit, so too many different bits rule a pair out within the join.
    """
    differing = (1 - threshold) / (1 + threshold)

    def most(sizes: Column) -> Column:
        # A little more than the limit, so that rounding loses no pair.
        return F.floor(F.lit(differing) * sizes + F.lit(1e-6)).cast("int")

    bits = F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda odd, h: odd.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int")))
    )
    hashed = texts.select("tid", F.array_sort(F.transform(shingles(F.col("s")), lambda shingle: F.xxhash64(shingle))).alias("hashes")).select(
        "tid", "hashes", F.coalesce(F.size("hashes"), F.lit(0)).alias("n"), F.coalesce(bits, F.lit(0)).alias("odd")
    )
    largest = F.floor(F.col("n") / F.lit(threshold) + F.lit(1e-6)).cast("long")
    # Nothing here is NULL or empty; said so with coalesce and explode_outer, Spark does not work out all shingles to test it.
    dealt = (
        hashed.withColumn("digits", F.explode_outer(F.sequence(_digits("n"), _digits(largest))))
        .withColumn("parts", most(F.lit(2) * (F.pow(F.lit(2), "digits") - F.lit(1))) + F.lit(1))
        .withColumn("part", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - F.lit(1))))
    )
    # The low bits chose the place in ``odd``; the parts are dealt by others.
    inside = F.filter("hashes", lambda h: F.pmod(F.shiftright(h, 8), F.col("parts")) == F.col("part"))
    keyed = dealt.select("tid", "n", "odd", F.xxhash64("digits", "part", inside).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= most(F.col("a.n") + F.col("b.n"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.tid") < F.col("b.tid")) & near)
    return met.select(F.col("a.tid").alias("ta"), F.col("b.tid").alias("tb")).distinct()


def near_duplicates(profiles: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs (id_a < id_b) whose name-and-address shingle sets have Jaccard >= threshold.

    Exact copies of the normalised text are grouped first.  Distinct texts are
    paired by ``similar_texts``, which misses no pair, and every pair is
    verified by its exact Jaccard index, so none below the threshold is reported.
    """
    members = _normalised_name_address(profiles).filter(F.length("s") >= 3).withColumn("tid", F.xxhash64("s"))
    texts = members.select("tid", "s").distinct()
    members = members.select(KEY, "tid")
    sa, sb = shingles(F.col("sa")), shingles(F.col("sb"))
    verified = (
        materialize(similar_texts(texts, threshold))
        .join(texts.toDF("ta", "sa"), "ta")
        .join(texts.toDF("tb", "sb"), "tb")
        .filter(F.size(F.array_intersect(sa, sb)) / F.size(F.array_union(sa, sb)) >= F.lit(threshold))
        .select("ta", "tb")
    )
    across = (
        verified.join(members.withColumnRenamed("tid", "ta").withColumnRenamed(KEY, "x"), "ta")
        .join(members.withColumnRenamed("tid", "tb").withColumnRenamed(KEY, "y"), "tb")
        .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"))
    )
    # Copies of one text are all similar (Jaccard 1): every pair among them is reported.
    same = (
        members.alias("m1")
        .join(members.alias("m2"), (F.col("m1.tid") == F.col("m2.tid")) & (F.col(f"m1.{KEY}") < F.col(f"m2.{KEY}")))
        .select(F.col(f"m1.{KEY}").alias("id_a"), F.col(f"m2.{KEY}").alias("id_b"))
    )
    return across.unionByName(same).distinct()
