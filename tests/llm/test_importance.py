"""Importance resampling against plain Python.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lakeforge.llm import importance


def test_checksums_match_zlib():
    rng = random.Random(1)
    data = np.frombuffer(bytes(rng.randrange(256) for _ in range(100_000)), dtype=np.uint8)
    spans = [(0, 1), (5, 69), (5, 70), (7, 135), (9, 138), (0, 100_000), (3, 65_540)] + [(a, a + rng.randint(1, 900)) for a in range(300)]
    got = importance.span_crcs(data, *np.array(spans).T)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i: i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn(docs, target, longest, buckets, percent, least):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([text for _, text in docs], target))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for i, text in docs:
        n, found = features(text, longest)
        weight = sum(gains[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((o for o in out if o[1] >= least), key=lambda o: (-o[4], o[0] is not None, o[0] or 0))
    for rank, o in enumerate(able[: percent * len(able) // 100]):
        o[5] = rank + 1
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_python(spark, longest):
    rng = random.Random(longest)
    words = ["Éa", "b2", "cc", "DD", "e" * 200, "naïve", "x"]
    texts = [None, "", "...", "z" * 70_000, "one"] + ["".join(rng.choice(words) + rng.choice([" ", "  ", ", ", "\n"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    texts += ["touching", "texts"] + texts[7:9]
    docs = [*enumerate(texts), (None, texts[6])]
    target = ["cc dd b2 cc", None, "x cc"]
    frame = spark.createDataFrame([(i, t, 0, "n") for i, t in docs], "doc_id long, text string, score int, bucket string")
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, longest=longest, buckets=500)
    assert Counter(map(tuple, got.collect())) == drawn(docs, target, longest, 500, 30, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [r.rank for r in importance.resample(some, none, 100).collect()] == [1]
