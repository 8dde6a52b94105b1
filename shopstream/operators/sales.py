"""Order headers joined with their lines and buyers: the sale-detail table.

Order lines carry no event time of their own, so a header and its lines are
matched on transport arrival time: a line belongs to its header when both
arrived within a tolerance of each other. The join is an equi-join on the
order id with a range condition, planned as a sort-merge join; order ids are
unique on the header side, so no key is hot. Buyers are attached with a left
join on ``user_id``; one account may place a large share of all orders, and
the skewed join partitions are split at run time by adaptive execution (see
:mod:`shopstream.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import strict_date, user_age
from shopstream.operators.joins import splittable_join
from shopstream.sources.sinks import latest_by_key

DEFAULT_TOLERANCE_S = 600
SALE_DETAIL_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                       "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]


def _gap_seconds(line_ts: str, header_ts: str):
    return (F.unix_micros(F.col(line_ts)) - F.unix_micros(F.col(header_ts))) / F.lit(1_000_000.0)


def within_tolerance(line_ts: str, header_ts: str, tolerance_s: int):
    """``|line - header| <= tolerance``, bounds included, as a range predicate
    Spark can evaluate inside the join."""
    tol = F.expr(f"INTERVAL {int(tolerance_s)} SECONDS")
    return (F.col(line_ts) >= F.col(header_ts) - tol) & (F.col(line_ts) <= F.col(header_ts) + tol)


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order id seen as a header or as a line's order, whether it has a
    header, and how many distinct lines it has.

    Lines are counted per order before the full outer join, so each side
    contributes one row per order id.
    """
    headers = orders.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id")).distinct() \
        .withColumn("_h", F.lit(True))
    per_order = (lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
                      .agg(F.count_distinct("id").alias("_n")))
    joined = headers.join(per_order, "order_id", "full_outer")
    return joined.select("order_id", F.coalesce("_h", F.lit(False)).alias("has_header"),
                         F.coalesce("_n", F.lit(0)).cast("long").alias("line_count"))


def join_order_lines(headers: DataFrame, lines: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Pairs (header, line) of the same order that arrived within
    ``tolerance_s`` of each other, either side first (an inner interval join)."""
    h = headers.select(F.col("id").alias("order_id"), F.col("arrival_ts").alias("order_arrival_ts"))
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_oid"),
                      F.col("arrival_ts").alias("line_arrival_ts"))
    cond = (F.col("order_id") == F.col("_oid")) & within_tolerance("line_arrival_ts", "order_arrival_ts", tolerance_s)
    return (h.join(ln, cond, "inner")
             .select("order_id", "order_detail_id", "order_arrival_ts", "line_arrival_ts",
                     _gap_seconds("line_arrival_ts", "order_arrival_ts").alias("gap_s")))


def match_lines(orders: DataFrame, lines: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S,
                matched: bool | None = True) -> DataFrame:
    """Lines joined to their stored order: those within the tolerance
    (``matched``), those whose header exists but arrived further apart, or,
    with None, both, told apart by ``_near``.

    ``orders`` are stored orders with ``arrival_ts``; ``lines`` decoded lines.
    """
    o = orders.select(F.col("id").alias("_oid"), "order_status", "create_time", "user_id",
                      F.col("create_date").alias("dt"), F.col("arrival_ts").alias("_o_arrival"),
                      *([F.col("seq").alias("_order_seq")] if matched is None else []))
    ln = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                      F.col("order_price").alias("sku_price"), F.col("arrival_ts").alias("_l_arrival"))
    near = within_tolerance("_l_arrival", "_o_arrival", tolerance_s)
    same_order = F.col("order_id") == F.col("_oid")
    if matched is None:
        return ln.join(o, same_order, "inner").withColumn("_near", near)
    return ln.join(o, same_order & (near if matched else ~near), "inner")


def enrich_sales(sales: DataFrame, users: DataFrame, date_col: str = "dt") -> DataFrame:
    """Attach gender, level and age of the current user row; a sale whose user
    is unknown keeps null attributes. Age counts whole days from birthday to
    the sale date divided by 365, truncated.

    One buyer may hold a large share of the sales; the join leaves such a
    partition for adaptive execution to split.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     F.col("user_level"), strict_date("birthday").alias("_birthday"))
    joined = splittable_join(sales, u, "user_id")
    return joined.withColumn("user_age", user_age(F.col("_birthday"), F.col(date_col)))


def sale_details(orders: DataFrame, lines: DataFrame, users: DataFrame,
                 tolerance_s: int = DEFAULT_TOLERANCE_S, matched: bool = True) -> DataFrame:
    """One sale-detail row per order line matched to its stored order, with
    the buyer's current attributes."""
    joined = match_lines(orders, lines, tolerance_s, matched)
    return enrich_sales(joined, users).select(*SALE_DETAIL_COLUMNS)


def known_versions(user_versions: DataFrame) -> DataFrame:
    """User versions with the time in which each was the newest that had arrived: from ``known_from`` until before
    ``known_until``, which is null for the last. A version that arrives after a newer one is never the newest."""
    arrived = Window.partitionBy("user_id").orderBy("_known_at", F.desc("seq"))
    rows = user_versions.select(F.col("id").alias("user_id"), "gender", "user_level", "birthday", "seq",
                                F.col("arrival_ts").alias("_known_at"))
    newest = F.max("seq").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    newer = rows.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("seq") > F.col("_newest")))
    return newer.select("user_id", "gender", "user_level", "birthday", F.col("_known_at").alias("known_from"),
                        F.lead("_known_at").over(arrived).alias("known_until"))


def with_buyer_at_storage(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Sale details with the buyer attributes known when they were stored: the
    newest user version that had arrived by ``stored_at``. Each sale meets the
    one version whose range holds that time."""
    versions = known_versions(user_versions).withColumn("_key", F.xxhash64("user_id")).withColumnRenamed("user_id", "_user")
    at = F.col("stored_at")
    holds = (F.col("user_id") == F.col("_user")) & (F.xxhash64("user_id") == F.col("_key")) & (F.col("known_from") <= at) & (
        F.col("known_until").isNull() | (at < F.col("known_until")))
    return sales.join(versions, holds, "left").select(
        *sales.columns, F.col("gender").alias("user_gender"), "user_level",
        user_age(strict_date("birthday"), F.col("dt")).alias("user_age"))


def stale_buyers(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Stored sale details whose gender, level or age differs from the current
    user row, brought up to date, with the stored values as ``old_*``."""
    attributes = {"user_gender": "old_gender", "user_level": "old_level", "user_age": "old_age"}
    current = enrich_sales(stored.withColumnsRenamed(attributes), users)
    same = [F.col(new).eqNullSafe(F.col(old)) for new, old in attributes.items()]
    return current.where(~(same[0] & same[1] & same[2]))


def enrich_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every stored order with its buyer's gender, level and age at the
    creation date; unknown users give nulls."""
    base = orders.select(F.col("id").alias("order_id"), "user_id", "create_date")
    return enrich_sales(base, users, "create_date").select(
        "order_id", "user_id", "create_date", "user_gender", "user_level", "user_age")


def users_with_age(users: DataFrame, as_of) -> DataFrame:
    """Current users with their birthday (strictly parsed) and age on ``as_of``."""
    birthday = strict_date("birthday")
    return users.select("id", birthday.alias("birthday"),
                        user_age(birthday, F.lit(str(as_of)).cast("date")).alias("user_age"))


def line_match_rate(headers: DataFrame, lines: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Lines per day of arrival by outcome of the arrival-time join:
    'matched', 'too_far' or 'no_header'."""
    h = headers.select(F.col("id").alias("_oid"), F.col("arrival_ts").alias("_o_arrival"))
    joined = lines.join(h, F.col("order_id") == F.col("_oid"), "left")
    cls = (F.when(F.col("_oid").isNull(), F.lit("no_header"))
            .when(within_tolerance("arrival_ts", "_o_arrival", tolerance_s), F.lit("matched"))
            .otherwise(F.lit("too_far")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival_ts") / F.lit(86_400_000_000)).cast("int"))
    return joined.groupBy(day.alias("day"), cls.alias("match_class")).agg(F.count("*").alias("lines"))


def sku_sales_by_day(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units and line value per order day and SKU. Lines join their
    stored order whatever the arrival times; SKU totals combine partially, so
    a best-selling SKU does not gather in one task."""
    o = orders.select(F.col("id").alias("_oid"), "create_date")
    joined = lines.join(o, F.col("order_id") == F.col("_oid"), "inner")
    value = F.when(F.col("order_price").isNotNull() & F.col("sku_num").isNotNull(),
                   F.col("order_price") * F.col("sku_num"))
    return joined.groupBy("create_date", "sku_id").agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum("sku_num"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(value).cast("double"), F.lit(0.0)).alias("line_value"))


def top_skus(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKUs on the most lines, ties by SKU id; ranked from 1."""
    counts = lines.where(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.count("*").alias("line_count"))
    top = counts.orderBy(F.desc("line_count"), F.asc("sku_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("line_count"), F.asc("sku_id"))).cast("int")
    return top.select(rank.alias("rank"), "sku_id", "line_count")


def age_band(age_col: str = "user_age"):
    """'<20', '20-29' or '>=30'; null for an unknown age."""
    a = F.col(age_col)
    return F.when(a < 20, F.lit("<20")).when(a <= 29, F.lit("20-29")).when(a >= 30, F.lit(">=30"))


def sales_by_gender_age_band(sales: DataFrame) -> DataFrame:
    """Sale-detail lines and their value per day, buyer gender and age band."""
    return sales.groupBy("dt", "user_gender", age_band().alias("age_band")).agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum("sku_price").cast("double"), F.lit(0.0)).alias("line_value"))


def lines_one_per_id(lines: DataFrame) -> DataFrame:
    """Raw order lines, one per id."""
    return latest_by_key(lines, ["id"], ["seq", "arrival_ts"])
