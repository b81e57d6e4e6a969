"""Personal data found by labelers that vote, weighed by how far each can be trusted.

Strict forms (e-mail and IP addresses, card and phone numbers) always count.  Looser ones, such as
"ann at example dot com" or a number that fails its checksum, are voted on by form, word lists and
the words before them.  Expectation-maximisation estimates from the votes alone how reliable each
labeler is; its probabilities then train a span classifier on the surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone", "id", "name")
STRICT_KINDS = 4
# Possessive quantifiers keep the matcher from recursion and from trying each run again at every place in it.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Given names and titles that may open a name.
GIVEN_NAMES = ("Anna", "Carlos", "David", "Elena", "Emma", "Hans", "James", "John", "Jean", "Jose", "Juan", "Julia", "Karl", "Laura",
               "Lucas", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Thomas", "William")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur", "Senora")
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++"
             r"(?:(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "name": rf"\b(?=[A-Z])(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAMES)})(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}+",
}
ANY_LOOSE = "|".join(LOOSE.values())
# Strict forms come first, so that no loose match lies within one.
LOOSE_OR_STRICT = "|".join([STRICT["email"], STRICT["ip"], STRICT["phone"], r"[0-9](?:[\x20-]?+[0-9]){12,}+", *(f"({p})" for p in LOOSE.values())])

# Word lists that a value is looked up in, by kind: domains, card issuers and given names.
KNOWN = {"email": r"(?i)(?:\.|dot[)\]]?)\x20?(?:com|org|net|edu|gov|info|de|es|fr|uk)$", "card": r"^(?:4|5[1-5]|3[47]|6011)",
         "name": rf"(?:{'|'.join(GIVEN_NAMES)})"}
# Words before a value that speak for its kind, and words that speak against any.
CUES = {"email": r"\b(?:e-?mail|contact|write|reach)\b", "ip": r"\b(?:ip|address|host|login|visitor)\b", "card": r"\b(?:card|visa|mastercard|credit|payment)\b",
        "phone": r"\b(?:phone|tel|telephone|call|mobile|cell|fax|ring)\b", "id": r"\b(?:ssn|social|security|passport|id)\b",
        "name": r"\b(?:name|named|am|signed|dear|contact|patient|author)\b"}
AGAINST = r"\b(?:version|section|isbn|part|order|item|serial|sku|invoice|page|article|street|saint|example|sample)\b"
LABELERS = ("form", "known", "cue", "against")
BEFORE = 48  # characters before a match that are looked at
BUCKETS = 4096
ROUNDS = 8
CHUNK = 128

SPAN = "struct<rank:int,start:int,stop:int>"
CANDIDATE = "struct<rank:int,start:int,stop:int,votes:array<int>,traits:array<int>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def constants(values: list[float]) -> Column:
    """An array of fixed numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def running_total(lengths: Column) -> Column:
    """Sums up to each place of an array, chunk by chunk, so that long arrays are not copied for each element."""
    def grown(first: Column, rest: Column) -> Column:
        return F.aggregate(rest, F.array(first), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(chunks: Column) -> Column:
        starts = grown(F.lit(0), F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + x)))
        return F.flatten(F.zip_with(chunks, F.slice(starts, 1, F.size(chunks)), lambda c, first: F.slice(grown(first, c), 2, F.size(c))))

    def cut(all_lengths: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_lengths) - 1) / CHUNK).cast("int")),
                           lambda i: F.slice(all_lengths, i * CHUNK + 1, CHUNK))

    return bound(bound(lengths, cut), joined)


def matches(text: Column, pattern: str, groups: int = 0) -> Column:
    """Leftmost non-overlapping matches: start, stop (code points), hit, the text before, and the group that matched."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    named = [F.regexp_extract_all(text, F.lit(pattern), F.lit(g + 1)).alias(f"g{g}") for g in range(groups)]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), *named)

    def place(p: Column, stop: Column) -> Column:
        group = F.coalesce(*[F.when(p[f"g{g}"] != "", g) for g in range(groups)], F.lit(-1))
        return F.struct((stop - F.length(p["hit"])).alias("start"), stop.alias("stop"), p["hit"].alias("hit"),
                        F.lower(F.right(p["gap"], F.lit(BEFORE))).alias("before"), group.alias("group"))

    return bound(parts, lambda found: F.slice(F.zip_with(
        found, running_total(F.transform(found, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))), place), 1, F.size(found) - 1))


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_strict(kind: str, hit: Column) -> Column:
    """Whether a match of the strict form of ``kind`` also meets its limits."""
    if kind == "ip":
        return hit.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}\z")
    if kind == "card":
        return F.length(digits(hit)).between(13, 19) & F.call_function("luhn_check", digits(hit))
    return F.length(digits(hit)).between(9, 15) if kind == "phone" else F.lit(True)


def candidate(kind: str, form: Column, m: Column) -> Column:
    """A match with the labelers' votes (1 for, -1 against, 0 none) and the hashed traits that the classifier sees."""
    def vote(pattern: str | None, text: Column, value: int) -> Column:
        return F.when(text.rlike(pattern), value).otherwise(0) if pattern else F.lit(0)

    words = F.slice(F.reverse(F.split(F.regexp_replace(m["before"], r"[^\p{L}]+$", ""), r"[^\p{L}]+")), 1, 3)
    traits = F.concat(F.array(F.concat(F.lit("form "), form.cast("string"))), F.transform(words, lambda w: F.concat(F.lit("word "), w)))
    return F.struct(F.lit(KINDS.index(kind)).alias("rank"), m["start"].alias("start"), m["stop"].alias("stop"),
                    F.array(form, vote(KNOWN.get(kind), m["hit"], 1), vote(CUES[kind], m["before"], 1), vote(AGAINST, m["before"], -1)).alias("votes"),
                    F.transform(traits, lambda t: F.pmod(F.xxhash64(F.lit(kind), t), F.lit(BUCKETS)).cast("int")).alias("traits"))


def strict_candidates(text: Column, kind: str) -> Column:
    """Matches of a strict form; those that fail the card checksum stay as candidates, other failures go."""
    def judge(m: Column) -> Column:
        return candidate(kind, F.when(is_strict(kind, m["hit"]), 1).otherwise(-1), m)

    found = matches(text, STRICT[kind])
    if kind == "card":
        found = F.filter(found, lambda m: F.length(digits(m["hit"])).between(13, 19))
    elif kind != "email":
        found = F.filter(found, lambda m: is_strict(kind, m["hit"]))
    return F.when(text.rlike(STRICT[kind]), F.transform(found, judge)).otherwise(F.array().cast(f"array<{CANDIDATE}>"))


def loose_candidates(text: Column) -> Column:
    """Matches of loose forms outside strict ones."""
    def of_kind(m: Column) -> Column:
        out = F.lit(None).cast(CANDIDATE)
        for i, kind in enumerate(LOOSE):
            out = F.when(m["group"] == i, candidate(kind, F.lit(0), m)).otherwise(out)
        return out

    found = F.filter(matches(text, LOOSE_OR_STRICT, len(LOOSE)), lambda m: m["group"] >= 0)
    return F.when(text.rlike(ANY_LOOSE), F.transform(found, of_kind)).otherwise(F.array().cast(f"array<{CANDIDATE}>"))


def vote_odds(votes: DataFrame, rounds: int = ROUNDS) -> Column:
    """Log-odds that a candidate with an array ``votes`` is personal data, by expectation-maximisation.

    ``votes`` has ``votes`` and ``n``, one row for each pattern of votes that occurs: 81 at most.
    Both classes weigh the same, so that the many strict matches do not carry the loose ones.  A labeler
    starts as right nine times of ten, an assumption worth twenty candidates.
    """
    believed = [(0.1, 0.9), (1.0, 1.0), (0.9, 0.1)] * len(LABELERS)  # of votes -1, 0 and 1, where the answer is yes and no

    def odds(shares: list[tuple[float, float]]) -> Column:
        table = constants([math.log(yes / no) for yes, no in shares])
        return sum((F.element_at(table, F.col("votes")[i] + 3 * i + 2) for i in range(len(LABELERS))), F.lit(0.0))

    shares = believed
    cell = [F.col("votes")[i] == v for i in range(len(LABELERS)) for v in (-1, 0, 1)]
    for _ in range(rounds):
        weighed = votes.select("votes", "n", (1 / (1 + F.exp(-odds(shares)))).alias("p")) \
            .select("votes", (F.col("n") * F.col("p")).alias("yes"), (F.col("n") * (1 - F.col("p"))).alias("no"))
        sums = weighed.agg(*[F.coalesce(F.sum(F.when(c, F.col(answer))), F.lit(0.0)) for c in [F.lit(True), *cell] for answer in ("yes", "no")]).first()
        shares = [tuple((sums[2 * k + 2 + c] + 10 * believed[k][c]) / (sums[c] + 20) for c in (0, 1)) for k in range(len(cell))]
    return odds(shares)


def trait_weights(candidates: DataFrame, odds: Column) -> Column:
    """Log-odds of each hashed trait, learned from the probabilities that the votes gave, as one array."""
    p = 1 / (1 + F.exp(-odds))
    seen = candidates.select(p.alias("p"), F.explode("traits").alias("trait")).groupBy("trait").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    weights = [0.0] * BUCKETS
    # There are BUCKETS traits at most.
    for row in seen.select("trait", F.log((F.col("yes") + 1) / (F.col("no") + 1)).alias("w")).collect():
        weights[row["trait"]] = round(row["w"], 4)
    return constants(weights)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``id_col``, ``base`` (strict spans) and ``spans`` (those and the loose ones that the classifier
    takes for personal data), arrays of rank (place in ``KINDS``), start and stop in code points, by rank and start.
    Null and empty texts have no spans, equal rows each get their own, no rows give no rows, and other columns
    are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[strict_candidates(text, kind) for kind in STRICT], loose_candidates(text))
    rows = stored(docs.select(F.col(id_col).alias("_id"), found.alias("found")), "personal_data_candidates")
    each = rows.where(F.size("found") > 0).select(F.inline("found"))
    votes = stored(each.groupBy("votes").agg(F.count(F.lit(1)).alias("n")), "personal_data_votes")
    weights = trait_weights(each, vote_odds(votes))

    def personal(c: Column) -> Column:
        return F.aggregate(c["traits"], F.lit(0.0), lambda total, t: total + F.element_at(weights, t + 1)) > 0

    def spans(keep: Callable[[Column], Column]) -> Column:
        return F.array_sort(F.transform(F.filter("found", keep), lambda c: F.struct(c["rank"], c["start"], c["stop"]).cast(SPAN)))

    def strict(c: Column) -> Column:
        return (c["rank"] < STRICT_KINDS) & (c["votes"][0] == 1)

    return rows.select(F.col("_id").alias(id_col), spans(strict).alias("base"), spans(lambda c: strict(c) | personal(c)).alias("spans"))


def of_rank(rank: int, span: Column) -> Column:
    return span["rank"] == rank


def digest_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["stop"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with the number of strict spans of each kind."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    counts = [F.size(F.filter("base", partial(of_rank, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(STRICT)]
    return found.select("doc_id", *counts, F.sha2(digest_text(F.col("base")), 256).alias("base_sha256"), digest_text(F.col("spans")).alias("spans"))
