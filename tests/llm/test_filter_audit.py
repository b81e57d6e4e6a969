"""The filter audit against applying the filters one after another.  All rows are made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from lakeforge.llm import filter_audit


def applied_in_turn(rows, letters):
    """Counts from filtering in every order; a row is (part, failed letters, good)."""
    parts = defaultdict(list)
    for part, failed, good in rows:
        parts[part or ""].append((failed, good))
    out = []
    for part, docs in parts.items():
        steps, value = [], Counter()
        for order in permutations(letters):
            left = docs
            for i, k in enumerate(order):
                gone, left = [d for d in left if k in d[0]], [d for d in left if k not in d[0]]
                value[k] += len(gone)
                steps.append((k, [part, "".join(order), i + 1, len(left), len(gone), sum(k in f for f, _ in docs) - len(gone),
                                  sum(f == k for f, _ in docs), sum(bool(g) for _, g in gone)]))
        out += [tuple([*s, value[k]]) for k, s in steps]
    return sorted(out)


def test_audit_matches_filtering_in_turn(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "", None]), "".join(k for k in "WXYZ" if rng.random() < 0.3), rng.choice([True, False, None])) for _ in range(400)]
    rows += [("clean", "", True)] * 2
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "source string, letters string, good boolean, part int, failed int")
    got = filter_audit.audit_filters(docs, {k: F.col("letters").contains(k) for k in "WXYZ"}, F.col("source"), {"good_lost": F.col("good")})
    assert sorted(map(tuple, got.collect())) == applied_in_turn(rows, "WXYZ")
    assert filter_audit.audit_filters(docs.limit(0), {"W": F.lit(True)}, F.col("source"), {}).count() == 0


def test_paths_add_up_to_all_orders():
    through = filter_audit.paths_through(5)
    assert len(through) == 80
    assert all(sum(n for (state, _), n in through.items() if state.bit_count() == size) == 120 for size in range(5))


def test_text_failures(spark):
    texts = [None, "", "a b", " ".join(f"w{i}" for i in range(50)), "  one\ttwo two\x0bone\r\n", "ABC def", "50% off", "x " * 60_000]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string") \
        .select("i", filter_audit.text_failures(F.coalesce("text", F.lit(""))).alias("f")).select("i", "f.*").collect()
    assert [tuple(r[1:]) for r in sorted(got)] == [(True, False, False, False)] * 3 + [(False, False, False, False), (True, False, False, False),
                                                                                     (True, False, True, False), (True, False, False, True), (False, True, False, False)]


def test_copies_are_later_rows_with_the_same_text(spark):
    rows = [(1, "a", "old"), (2, "a", "old"), (2, "b", "old"), (3, "b", None), (None, "a", None), (4, "c", None), (4, "c", None)]
    got = filter_audit.with_copies(spark.createDataFrame(rows, "doc_id long, digest string, copy string"), "doc_id", "digest").collect()
    assert Counter((r.doc_id, r.digest, r.copy) for r in got) == Counter(
        [(1, "a", False), (2, "a", True), (2, "b", False), (3, "b", True), (None, "a", False), (4, "c", False), (4, "c", False)])
