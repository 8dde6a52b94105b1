"""From looking to buying: device funnels, coupon conversion, products bought
together and order value per buyer level.

Accounts, devices and products can each hold a large share of the rows, so
every join here is between frames already reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import utc_date_from_millis, wall_time_as_utc
from shopstream.operators.joins import splittable_join
from shopstream.operators.pairs import count_pairs
from shopstream.operators.spread import tasks_for
from shopstream.session import checkpoint_root

FUNNEL_STAGES = {"clicked": "clickItem", "carted": "addCart", "took_coupon": "coupon"}
#: Up to this size a table of short rows goes to every task, so that the other side of a join stays where it is.
SMALL_TABLE_ROWS = 500_000


def event_funnel_by_day(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Devices per UTC day that clicked an item, added to cart, took a coupon,
    and placed an order through one of the accounts used on them that day.
    Stages are counted independently of each other."""
    seen = (events.where(F.col("mid").isNotNull())
                  .select(utc_date_from_millis("ts").alias("log_date"), "mid", "uid", "evid").distinct())
    devices = seen.groupBy("log_date", "mid").agg(
        *[F.max(F.coalesce(F.col("evid") == evid, F.lit(False)).cast("int")).alias(stage)
          for stage, evid in FUNNEL_STAGES.items()])
    stages = devices.groupBy("log_date").agg(*[F.sum(stage).cast("long").alias(stage) for stage in FUNNEL_STAGES])
    buyers = orders.where(F.col("user_id").isNotNull()).select(
        F.col("create_date").alias("log_date"), F.col("user_id").alias("uid")).distinct()
    ordered = (seen.select("log_date", "mid", "uid").distinct().join(buyers, ["log_date", "uid"], "left_semi")
                   .groupBy("log_date").agg(F.count_distinct("mid").alias("ordered")))
    return stages.join(ordered, "log_date", "left").select(
        "log_date", *FUNNEL_STAGES, F.coalesce("ordered", F.lit(0)).cast("long").alias("ordered"))


def coupon_conversion_by_item(events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts that took an item's coupon, and how many of them placed an
    order with the item no earlier than their first coupon for it. An account
    qualifies exactly when its last purchase of the item is late enough."""
    takers = (events.where((F.col("evid") == "coupon") & F.col("uid").isNotNull() & F.col("itemid").isNotNull())
                    .groupBy("itemid", "uid").agg(F.min("ts").alias("_first_coupon")))
    created = F.unix_millis(wall_time_as_utc(F.col("create_time").try_cast("timestamp_ntz")))
    bought = (lines.select("order_id", F.col("sku_id").alias("itemid")).dropna().distinct()
                   .join(orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("uid"),
                                       created.alias("_created")), "order_id")
                   .groupBy("itemid", "uid").agg(F.max("_created").alias("_last_order")))
    per_item = takers.join(bought, ["itemid", "uid"], "left").groupBy("itemid").agg(
        F.count("*").alias("accounts"), F.count_if(F.col("_last_order") >= F.col("_first_coupon")).alias("buyers"))
    return per_item.withColumn("conversion", F.col("buyers") / F.col("accounts"))


def products_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their
    lift: how much more often than by chance they are bought together.

    Products in fewer orders than that cannot be in a pair and leave before
    the pairs are built, each within its order.
    """
    baskets = lines.select("order_id", "sku_id").dropna().distinct()
    sizes = baskets.groupBy("sku_id").agg(F.count("*").alias("orders"))
    common = splittable_join(baskets, sizes.where(F.col("orders") >= min_orders).select("sku_id"),
                             "sku_id", "left_semi")
    a, b = (common.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
              .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders))
    for name in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("sku_id").alias(f"sku_{name}"), F.col("orders").alias(f"orders_{name}")),
                           f"sku_{name}")
    n = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                        (F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def order_value_by_user_level(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and their value per creation date and current buyer level;
    orders without a known level form one group per day. Orders are summed
    per buyer and day before the buyers are joined."""
    per_buyer = orders.groupBy("create_date", "user_id").agg(
        F.count("*").alias("_orders"), F.sum("total_amount").alias("_amount"))
    levels = users.select(F.col("id").alias("user_id"), "user_level")
    return per_buyer.join(levels, "user_id", "left").groupBy("create_date", "user_level").agg(
        F.sum("_orders").alias("orders"), F.sum("_amount").cast("double").alias("order_amount"))


def recommend_products(orders: DataFrame, lines: DataFrame, neighbours: int = 20, top: int = 10,
                       min_accounts: int = 2) -> DataFrame:
    """For every buyer the ``top`` products not bought yet that other accounts
    bought along with the buyer's.

    Two products are linked by the number of accounts that bought both, from
    ``min_accounts`` on. A product's neighbours are those with the highest
    ``link ** 2 / (buyers of one * buyers of the other)``. A candidate scores
    the sum of its links to the buyer's products that have it as a neighbour.
    Ties go to the smaller product id.

    Products with fewer buyers than that leave before links are counted."""
    checkpoint_root(orders.sparkSession)
    buyers = orders.where(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    bought = (lines.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
                   .join(buyers, "order_id").select("user_id", "sku_id").distinct().checkpoint())
    products = (bought.groupBy("sku_id").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= min_accounts)
                      .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    links = count_pairs(bought, products, "user_id", "sku_id", min_accounts)
    # A product's own buyers are the same for all its links and don't change their order.
    closeness = F.col("groups") * F.col("groups") / F.col("accounts")
    nearest = Window.partitionBy("a").orderBy(closeness.desc(), "other")
    near = (links.join(products.select(F.col("number").alias("b"), F.col("sku_id").alias("other"), "accounts"), "b")
                 .withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= neighbours)
                 .join(products.select(F.col("number").alias("a"), "sku_id"), "a")
                 .select("sku_id", "other", F.col("groups").alias("link")).checkpoint())
    # A product names itself without a link, which marks what an account has already.
    named = near.union(near.select("sku_id", "sku_id", F.lit(None).cast("long")).distinct())
    tasks = tasks_for(bought.count() * neighbours, bought.sparkSession.sparkContext.defaultParallelism)
    scores = (bought.repartition(tasks, "user_id").join(F.broadcast(named) if near.count() <= SMALL_TABLE_ROWS else named, "sku_id")
                    .groupBy("user_id", F.col("other").alias("sku_id"))
                    .agg(F.sum("link").alias("score"), F.bool_or(F.col("link").isNull()).alias("_owned")).where(~F.col("_owned")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    ranked = scores.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("user_id", "rank", "sku_id", "score")
