"""Secret scan with corpus-wide ownership frequency.

Each text is searched for credential-like spans.  A value's hash is then counted
over all repositories and owners: one that many owners share is a copied example,
one that stays with few looks live.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.storage import stored
from lakeforge.sources.tables import table_path

# Kind, pattern, group that holds the value, and its least length, in the order in which kinds are listed.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Long mixed strings without a known form; they count only when their ownership looks live.
OPAQUE = ("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
EXAMPLE_OWNERS = 3

SPAN = "struct<start:int,rank:int,kind:string,stop:int,value:bigint>"


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of one kind, as an array of spans in code points.

    Splitting at the matches gives the text between them, whose lengths add up to the positions.
    """
    found = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("long"),
                                           F.length(x["value"]).alias("value_long"), F.xxhash64(x["value"]).alias("value")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        (start + x["long"]).alias("stop"), x["value"].alias("value"))
        kept = F.when(x["value_long"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + F.coalesce(x["long"], F.lit(0))).alias("at"), kept.alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, none, step, lambda done: done["spans"])) \
        .otherwise(F.array().cast(f"array<{SPAN}>"))


def is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def digest_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Credential spans of every row of ``docs``, told apart by who else holds the value.

    Returns ``id_col``, ``base`` and ``spans`` (arrays of kind, start, stop and value hash, by start and
    kind), ``n_live`` and ``n_example``.  A value held by ``example_owners`` owners or more is an example.
    Null and empty texts have no spans, null owners or repositories are not counted, equal rows each get
    their own result, and no rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(*[spans_of(text, i, *kind) for i, kind in enumerate(KINDS)]))
    long_mixed = F.filter(F.regexp_extract_all(text, F.lit(OPAQUE[1]), F.lit(0)), lambda v: v.rlike(MIXED))
    opaque = F.when(text.rlike(OPAQUE[1]) & (F.size(long_mixed) > 0), spans_of(text, len(KINDS), *OPAQUE)) \
        .otherwise(F.array().cast(f"array<{SPAN}>"))
    rows = stored(docs.select(F.col(id_col).alias("_id"), F.col(repository_col).alias("_repository"), F.col(owner_col).alias("_owner"),
                              base.alias("base"), opaque.alias("opaque"), F.monotonically_increasing_id().alias("_row")), "secret_spans")
    found = rows.where("size(base) + size(opaque) > 0").select("_row", "_repository", "_owner", F.explode(F.concat("base", "opaque")).alias("span"))
    owners = found.groupBy(F.col("span.value").alias("_value")).agg(
        F.countDistinct("_repository").alias("_repositories"), F.countDistinct("_owner").alias("_owners"))
    owners = stored(owners, "secret_owners")
    judged = found.join(owners, found["span.value"] == owners["_value"]).withColumn("_example", F.col("_owners") >= example_owners)
    live_opaque = (F.col("span.kind") == OPAQUE[0]) & ~F.col("_example")
    per_row = judged.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.when(live_opaque, F.col("span")))).alias("_more"),
        F.count_if(~F.col("_example") & ((F.col("span.kind") != OPAQUE[0]) | live_opaque)).alias("n_live"),
        F.count_if(F.col("_example") & (F.col("span.kind") != OPAQUE[0])).alias("n_example"),
        F.max("_repositories").alias("most_repositories"))
    out = rows.join(stored(per_row, "secret_rows"), "_row", "left")
    covered = F.filter(F.coalesce("_more", F.array().cast(f"array<{SPAN}>")),
                       lambda m: ~F.exists("base", lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"])))
    return out.select(F.col("_id").alias(id_col), "base", F.array_sort(F.concat("base", covered)).alias("spans"),
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example", "most_repositories")])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of all documents, with counts by kind."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    of_kind = [F.size(F.filter("base", partial(is_kind, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS]
    return scan_secrets(docs).select("doc_id", *of_kind, F.sha2(digest_text(F.col("base")), 256).alias("base_sha256"),
                                     digest_text(F.col("spans")).alias("spans"), "n_live", "n_example", "most_repositories")
