"""Corpus operators against plain Python on small rows, including odd ones.  All texts are made up for the tests."""

import glob
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm import decontamination, line_templates, mixing, quality, secrets, set_join, sharding, token_files, toxicity, vector_buckets
from lakeforge.session import fresh_location

DOCS = "doc_id long, text string, source string, shard string, taken string"


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 200).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 20)]
    return [None, "", "   ", "one two", "One  TWO", "a b c d e", sentence(2, 20000), *near, *near[:2], *[sentence(s, 60) for s in range(10, 25)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", None, "x", "y"), (3, "one two", "s0", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


def groups_of(ids, sets, alike):
    """Smallest id that each row reaches over links, by comparing all pairs."""
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if alike(sets[i], sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    least = defaultdict(list)
    for i, d in zip(root, ids):
        if d is not None:
            least[i].append(d)
    return [min(least[r]) if least[r] else None for r in root]


def test_similar_sets_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in rows]
    sets = [{tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    want = groups_of([d for d, _ in rows], sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 80 * len(a | b))
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in set_join.join_similar_sets(docs).collect())
    assert got == Counter((d, len(s), c) for (d, _), s, c in zip(rows, sets, want))
    assert set_join.join_similar_sets(docs.limit(0)).count() == 0


def test_long_texts_are_compared(spark):
    words = [f"w{i}" for i in range(240_000)]
    rows = [(1, " ".join(words[:160_000])), (2, " ".join(words[:159_000])), (3, " ".join(words[80_000:]))]
    got = set_join.join_similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 159_996, 1), (2, 158_996, 1), (3, 159_996, 3)]


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 16))
    vectors = [(base[i % 6] + 0.03 * rng.standard_normal(16)).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100, vectors[0], 0), (101, vectors[0], None), (102, None, 0), (103, [0.0] * 16, 0),
                                                             (104, [float("nan")] * 16, 0), (105, [None] * 16, 0), (None, vectors[1], 1)]
    sound = [v is not None and label is not None and None not in v and np.isfinite(v).all() and any(v) for _, v, label in rows]
    def alike(a, b):
        return bool(sound[a] and sound[b] and rows[a][2] == rows[b][2]) and np.dot(rows[a][1], rows[b][1]) >= 0.93 * np.linalg.norm(rows[a][1]) * np.linalg.norm(rows[b][1])
    links = [sum(alike(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))]
    want = groups_of([r[0] for r in rows], list(range(len(rows))), alike)
    got = vector_buckets.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == Counter((r[0], n, c) for r, n, c in zip(rows, links, want))


def test_secret_spans_and_owners(spark):
    # Invented credentials.
    key, shared = "AKIA" + "Q" * 16, "AKIA" + "Z" * 16
    rows = [(1, f"é password = 'abc123' and {key}", "a"), (2, "token=ab secret: key", "b"), (3, None, None), (4, "", "a"),
            *[(10 + i, f"see {shared}", f"o{i}") for i in range(4)]]
    got = {r.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.start, s.stop) for s in got[1].base] == [("assign", 2, 20), ("access", 26, 46)]
    assert (got[1].n_live, got[1].n_example, got[10].n_live, got[10].n_example) == (2, 0, 0, 1)
    assert not got[2].base and not got[3].spans and not got[4].spans


def test_recurring_templates_are_dropped(spark):
    rows = [(i, f"{sentence(i, 12)}\nPage {i} of 90 printed today\n\n{sentence(i + 50, 9)}") for i in range(5)] + [(7, None), (8, "")]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].n_dropped for i in (0, 4, 7, 8)] == [1, 1, 0, 0]
    assert got[2].text == f"{sentence(2, 12)}\n\n{sentence(52, 9)}" and got[7].text is None


def test_templates_with_equal_leading_words_are_told_apart(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo"]
    lines = [f"click here to read more about {n} today" for n in names] + [f"click here to share this page with {n}" for n in names] \
        + ["click here to read more about page today"]
    plain = ["click here to win seven old brown boots", "click here to hear what my uncle said"]
    copied = [(100 + i, "click here to open the shop door now") for i in range(40)]
    rows = [*enumerate(lines + plain), *copied]
    got = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: int(text not in plain) for i, text in rows}


def test_texts_are_not_shuffled_to_lose_their_templates(spark):
    rows = [(i, f"{sentence(i, 12)}\nPage {i} of 90 printed today") for i in range(40)]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        freed = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
        assert {r.doc_id: r.text for r in freed.collect()} == {i: sentence(i, 12) for i in range(40)}
        plan = freed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert plan.count("Exchange hashpartitioning(_near") == plan.count("Exchange ") > 0


def test_reordered_passages_leak(spark):
    item = sentence(7, 60).split()
    rows = [(1, sentence(8, 300) + " " + " ".join(item[30:] + item[:30]) + " end"), (2, sentence(9, 300)), (3, " ".join(item[:20])), (4, None), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in decontamination.find_leaks(docs, tests).collect()}
    assert got == {(1, 5): (1.0, 2), (None, 5): (1.0, 1)}
    assert sorted(r.doc_id for r in decontamination.drop_leaked(docs, tests).collect()) == [2, 3, 4]
    assert decontamination.find_leaks(docs, tests.limit(0)).count() == 0


def test_shards_are_even_and_keep_their_slots(spark, docs):
    many = spark.range(4000).select((F.col("id") % 7).alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), F.lit(1).alias("shard"))
    placed, shard_map = sharding.assign_shards(many, 8)
    loads = [r[0] for r in placed.groupBy("shard").agg(F.sum(F.length("text") + 1)).select("sum((length(text) + 1))").collect()]
    assert placed.columns == ["doc_id", "text", "shard", "virtual_slot"] and placed.count() == 4000
    assert len(loads) == 8 and max(loads) < 1.3 * min(loads)
    assert {r.version for r in shard_map.select("version").distinct().collect()} == {0, 1}
    assert sharding.assign_shards(docs, 8)[0].count() == docs.count() and sharding.assign_shards(docs.limit(0), 8)[0].count() == 0


def test_mix_meets_targets(docs):
    got = mixing.mix(docs).collect()
    assert len(got) == docs.count() and all(r.taken <= 3 * r._size for r in got)
    taken = Counter()
    for r in got:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) < 1 for (_, target), words in taken.items())
    assert all(0 <= p <= 1 for r in got for p in r.positions)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs).collect()))


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_token_files_give_back_the_tokenizer_ids(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame(
        [(50, "it's a_b  two\n\n three \n x!?é 12-3 "), (51, " lead\ttab\nnew"), (52, "a b 你好, wörld_'s"),
         (53, "one<|endoftext|>two <|endoftext|> three")], "doc_id long, text string"))
    plain = Tokenizer.from_file(path)
    want = Counter()
    for r in odd.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        want[r.doc_id, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())] += 1
    home = fresh_location(spark, "tokens")
    token_files.write_tokens(odd, path, home)
    # Another session has nothing but the files.
    got = token_files.read_tokens(spark.newSession(), home).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]


def test_token_files_stand_in_the_order_of_ids(spark):
    rng = random.Random(6)
    rows = [(i, sentence(i, rng.choice([1, 5, 900]))) for i in rng.sample(range(-3000, 3000), 3000)]
    home = fresh_location(spark, "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), home)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{home}/documents/part-*.parquet"))
    assert len(files) > 4
    assert [i for f in files for i in pq.read_table(f)["doc_id"].to_pylist()] == sorted(i for i, _ in rows)
    got = token_files.read_tokens(spark, home).orderBy("doc_id").collect()
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()


def test_grades_on_held_out_texts(spark):
    def text(i):
        words = sentence(i, 80)
        return (words.replace(" ", "### "), words.upper(), words)[i % 3], (0, 1, 2)[i % 3]
    sample = spark.createDataFrame([text(i) for i in range(240)], "text string, label int")
    model = quality.train_grades(sample, 3)
    rows = [(i, text(i)[0], text(i)[1], "old") for i in range(1000, 1060)] + [(1, None, 0, "old"), (2, "", 0, "old")]
    got = quality.grade_documents(spark.createDataFrame(rows, "doc_id long, text string, grade int, kept string"), model).collect()
    assert sum(abs(r.expected_grade - r.grade) < 0.5 for r in got) >= 58
    assert all(r.tails[0] >= r.tails[1] for r in got) and not [r for r in got if r.doc_id < 3 and r.kept]


def test_toxicity_sees_through_disguise(spark):
    # "blorf" stands for a word of abuse.
    sample = [(f"{sentence(i, 30)} {'blorfish' if i % 3 == 0 else 'plain'} end", int(i % 3 == 0)) for i in range(150)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(sample, "text string, label int"), exceptions=("blorfish soup",))
    rows = [(1, "you BL0RFISH here"), (2, "you blоrfish here"), (3, "nothing here"), (4, None), (5, ""), (6, "a blorfish soup please")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
    assert min(got[1], got[2]) >= 0.7 and max(got[3], got[4], got[5], got[6]) < 0.3
    assert toxicity.fit_lexicon(spark.createDataFrame([], "text string, label int")).terms == ()


def test_toxic_words_leave_their_harmless_neighbours_alone(spark):
    # "blorfish" stands for a word of abuse; "zag..." for a family of rare forms that only its beginning catches.
    forms = [f"zagg{end}" for end in ("en", "or", "um", "ine", "ot", "ack")]
    toxic = [f"{sentence(i, 30)} {'blorfish' if i % 2 else forms[i // 2 % 6]} end" for i in range(72)]
    sample = [(text, 1) for text in toxic] + [(f"{sentence(i, 30)} plain end", 0) for i in range(100, 250)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(sample, "text string, label int"), exceptions=("blorfish soup",))
    rows = [(1, "a blorfish here"), (2, "a zaggeter here"), (3, "the blorf river"), (4, "blorfing all day"), (5, "blorfish soup " * 5000)]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
    assert min(got[1], got[2]) >= 0.7 and max(got[3], got[4], got[5]) < 0.3
