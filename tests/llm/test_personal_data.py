"""Personal data against plain Python patterns, and the classifier on held-out wording.  All data is made up for the tests."""

import random
import re

from lakeforge.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def counts(kind, hit):
    number = re.sub("[^0-9]", "", hit)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in hit.split(".")),
            "card": lambda: 13 <= len(number) <= 19 and luhn(number), "phone": lambda: 9 <= len(number) <= 15}[kind]()


def strict_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if counts(kind, m[0])]


def named(spans):
    return [(personal_data.KINDS[s["rank"]], s["start"], s["stop"]) for s in spans]


def test_strict_spans_match_plain_patterns(spark):
    rng = random.Random(5)
    pieces = ["a@b.cd", ".@x.yz", "%", "1.2.3.4", "300.1.1.1", ".", "0007.1.2.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "+1 (243) 555-5526",
              "(", " ", "-", "é", "😀", "12", "555", "x", "\n", "4111111111111111", "+49 30 123456", "_"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(300))]
    texts += texts[-2:]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(None, "a@b.cd", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, votes string")
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: named(r.base) for r in got} == {i: strict_spans(t) for i, t, *_ in rows}
    assert all(set(map(tuple, r.base)) <= set(map(tuple, r.spans)) for r in got)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_long_texts_with_many_spans(spark):
    rows = [(1, "me@example.org " * 30_000), (2, "7" * 300_000), (3, "a" * 500_000 + "@"), (4, "1 " * 50_000)]
    got = {r.doc_id: r.base for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.stop) for s in got[1]] == [(15 * i, 15 * i + 14) for i in range(30_000)]
    assert not got[2] and not got[3] and not got[4]


def test_classifier_learns_from_votes(spark):
    """"zorbel" stands beside words that speak for a phone number and "blim" beside words against; held-out rows have only these two."""
    def number(i):
        return f"303 555 {i:04d}"
    taught = [f"call zorbel {number(i)}" if i % 2 else f"part blim {number(i)}" for i in range(200)]
    held_out = [f"{'zorbel' if i % 2 else 'blim'} {number(i)}" for i in range(40)]
    got = {r.doc_id: named(r.spans) for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(taught + held_out)), "doc_id long, text string")).collect()}
    right = [bool(got[200 + i]) == bool(i % 2) for i in range(40)]
    assert sum(right) >= 38 and got[201] == [("phone", 7, 19)]


def test_loose_forms(spark):
    texts = ["write to ann at example dot com please", "my name is Maria Smith", "security number 123-45-6789", "host 2001:db8:0:0:0:0:0:1 login"]
    rows = list(enumerate(texts * 5))
    got = {r.doc_id: [(k, texts[r.doc_id % 4][a:b]) for k, a, b in named(r.spans)] for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(4)] == [[("email", "ann at example dot com")], [("name", "Maria Smith")], [("id", "123-45-6789")], [("ip", "2001:db8:0:0:0:0:0:1")]]
