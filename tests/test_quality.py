"""Identity clusters, near-duplicates and estimates against brute force."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from recordkit.operators.quality import distinct_email_estimate, hot_emails, identity_clusters, near_duplicates, similar_texts
from recordkit.sources.tables import load


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_clusters_equal_union_find(spark, odd):
    profiles = load(spark, odd, "profiles")
    rows = profiles.select("employee_id", "employee_email", "employee_pan").collect()
    groups = {}
    for r in rows:
        if r.employee_email:
            groups.setdefault(("e", r.employee_email.lower()), []).append(r.employee_id)
        if r.employee_pan:
            groups.setdefault(("p", r.employee_pan.upper()), []).append(r.employee_id)
    pairs = [(ids[0], other) for ids in groups.values() for other in ids[1:]]
    expected = _union_find(pairs, [r.employee_id for r in rows])
    got = {r["employee_id"]: r["cluster_id"] for r in identity_clusters(profiles).collect()}
    assert got == expected


def test_identity_clusters_chain(spark):
    # 1-2 share an e-mail, 2-3 a PAN (case differs), 3-4 an e-mail; 5 is alone; empty values link nothing.
    df = spark.createDataFrame(
        [(1, "a@x", None), (2, "A@x", "p1"), (3, "c@x", "P1"), (4, "C@X", ""), (5, "", "")],
        "employee_id bigint, employee_email string, employee_pan string",
    )
    got = {r["employee_id"]: r["cluster_id"] for r in identity_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5}


def _jaccard(a, b):
    def shingles(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    sa, sb = shingles(a), shingles(b)
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_equal_brute_force(spark):
    # Made-up names and addresses with near copies, exact copies and a short one.
    people = [
        (1, "Ada Lane", "12 Hill Road, Springfield"),
        (2, "ada lane", "12 Hill Road, Springfield."),
        (3, "Ada  Lane", "12 hill road, springfield"),
        (4, "Bo Chen", "4 Sea Street"),
        (5, "Bo Chen", "9 Other Avenue, Far Town"),
        (6, "Cy", None),
        (7, "Ada Lane", "12 Hill Road, Springfiel"),
        (8, None, "12 Hill Road, Springfield"),
        (9, "x", ""),
    ]
    df = spark.createDataFrame(people, "employee_id bigint, employee_username string, employee_address string")

    def norm(u, a):
        return " ".join(((u or "").lower() + " " + (a or "").lower()).split())

    texts = {i: norm(u, a) for i, u, a in people if len(norm(u, a)) >= 3}
    expected = {
        (a, b) for a, b in itertools.combinations(sorted(texts), 2) if _jaccard(texts[a], texts[b]) >= 0.9
    }
    got = {(r["id_a"], r["id_b"]) for r in near_duplicates(df).collect()}
    assert got == expected and (1, 3) in got


def test_similar_texts_miss_no_pair_and_bring_few_others(spark):
    # Made-up people of one street: most of them share more than half of their text.
    streets = ["Meadow Close, Northbridge", "Meadow Lane, Northbridge"]
    texts = [f"person{i * 7919 % 1000} {i % 40} {streets[i % 2]}{'.' * (i % 3)}".lower() for i in range(400)]
    texts += [text + end for text in texts[:50] for end in ("x", " no. 1, second floor")]
    table = spark.createDataFrame(list(enumerate(texts)), "tid long, s string")
    for threshold in (0.9, 0.7):
        expected = {(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if _jaccard(texts[a], texts[b]) >= threshold}
        got = {(r["ta"], r["tb"]) for r in similar_texts(table, threshold).collect()}
        assert expected and expected <= got
        assert len(got) < len(texts) ** 2 / 8 if threshold == 0.9 else True


def test_estimates(spark, small):
    profiles = load(spark, small, "profiles")
    exact = profiles.select(F.lower("employee_email")).filter(F.col("lower(employee_email)").isNotNull()).distinct().count()
    est = distinct_email_estimate(profiles).first()
    assert abs(est.distinct_emails - exact) <= 0.05 * exact and est.exact_rows == profiles.count()
    changes = load(spark, small, "changes")
    total = changes.count()
    hot = {r["email_key"]: r["est_requests"] for r in hot_emails(changes).collect()}
    counts = {
        r[0]: r[1] for r in changes.groupBy(F.lower("key_email")).count().collect() if r[0] is not None
    }
    assert all(e in hot for e, n in counts.items() if n >= 0.01 * total)
    assert all(counts[e] >= 0.005 * total and abs(hot[e] - counts[e]) <= 0.01 * counts[e] for e in hot)
