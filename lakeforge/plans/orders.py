"""Smoothie orders: picks to orders with ordered odd ids, the kitchen queue and status edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.aggregates import ordered_listagg
from ..operators import versions
from ..operators.changes import duplicate_keys, merge_update, update_where, with_defaults
from ..operators.ids import assign_ids
from ..operators.windows import deal_finely

ORDER_SCHEMA = StructType([
    StructField("order_uid", LongType()),
    StructField("ingredients", StringType()),
    StructField("name_on_order", StringType()),
    StructField("order_filled", BooleanType()),
    StructField("order_ts", TimestampType()),
])
MAX_INGREDIENTS = 5


def build_orders(picks: DataFrame, key: str = "pick_key", start: int = 1, step: int = 2,
                 offset: int = 0, intake_time: Column | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Orders from picks (key, ingredient, name_on_order): at most five ingredients each.

    Ingredients are distinct per order, taken in ascending byte order, each
    followed by one space.  Ids run start, start + step, ... in key order after
    ``offset`` earlier orders, or after the last id of ``existing`` orders; omitted columns take their defaults (not
    filled, intake time).  The key column is kept beside the order columns.  Picks are dealt by key once, for all steps.
    """
    picks = deal_finely(picks.select(key, "ingredient", "name_on_order"), key)
    names = picks.where(F.col("ingredient").isNotNull()).select(key, "ingredient").distinct()
    ranked = names.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy("ingredient"))) \
        .where(F.col("_r") <= MAX_INGREDIENTS)
    lists = ordered_listagg(ranked, [key], F.concat(F.col("ingredient"), F.lit(" ")), F.col("ingredient"),
                            "", "ingredients")
    named = lists.join(picks.select(key, "name_on_order").dropDuplicates([key]), key, "left")
    numbered = assign_ids(named, key, "order_uid", start=start, step=step, offset=offset, existing=existing)
    ts = intake_time if intake_time is not None else F.current_timestamp()
    return with_defaults(numbered, ORDER_SCHEMA, {"order_filled": F.lit(False), "order_ts": ts}, keep=[key])


def take_orders(spark: SparkSession, picks: DataFrame, home: str, key: str = "pick_key") -> None:
    """Append a batch of orders to the orders table at ``home``, with ids and a batch number that go on from those stored.

    The picks' key is kept with each order.  Stored orders are not touched.
    """
    stored = versions.current(spark, home)
    last = stored.agg(F.max("batch")).first()[0] if stored is not None else None
    versions.append(build_orders(picks, key, existing=stored).withColumn("batch", F.lit((last or 0) + 1)), home)


def order_id_clashes(orders: DataFrame) -> DataFrame:
    """Order ids that occur more than once (none when ids are assigned by ``build_orders``)."""
    return duplicate_keys(orders, ["order_uid"])


def pending(orders: DataFrame) -> DataFrame:
    """Orders not yet filled, as the kitchen screen lists them."""
    return orders.where(~F.coalesce(F.col("order_filled"), F.lit(False))) \
        .select("order_uid", "ingredients", "name_on_order")


def apply_status(orders: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply (order_uid, order_filled) edits; unmatched orders and edits change nothing."""
    return merge_update(orders, edits, {"order_uid": "order_uid"}, {"order_filled": "order_filled"})


def fill_unnamed(orders: DataFrame) -> DataFrame:
    """Mark orders without a name as filled."""
    return update_where(orders, F.col("name_on_order").isNull(), {"order_filled": F.lit(True)})
