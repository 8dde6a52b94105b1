"""Row changes of the shop database: user history and order status over time.

The database log tells every change of a row in order, by change id and position
in the record. Records can be delivered more than once, as exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.parsing import one_json_value
from shopstream.operators.ingest import ROW_DATA

OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
USER_FIELDS = ["login_name", "user_level", "birthday", "gender"]
DELETED = "deleted"


def row_changes(changes: DataFrame, database: str = "shop", table: str | None = None) -> DataFrame:
    """One row per changed row of a database, or of one table in it: ``table_name, id, change_id, pos, op, executed_at,
    image``. ``id`` is null where the image is not a JSON object with an id."""
    wanted = (F.col("database") == F.lit(database)) & (F.col("entry_type") == F.lit(ROW_DATA)) & F.col("op").isin(OPERATIONS)
    wanted &= F.col("table_name").isNotNull() if table is None else F.col("table_name") == F.lit(table)
    rows = changes.where(wanted).select("table_name", "change_id", "op", "executed_at", F.posexplode("row_images").alias("pos", "image"))
    usable = F.when(one_json_value("image"), F.get_json_object("image", "$.id"))
    return rows.select("table_name", usable.alias("id"), "change_id", F.col("pos").cast("int"), "op", "executed_at", "image")


def user_changes(changes: DataFrame, database: str = "shop") -> DataFrame:
    """Changes of users with an id, with the user's fields as text."""
    rows = row_changes(changes, database, "user_info").where(F.col("id").isNotNull())
    fields = [F.get_json_object("image", f"$.{name}").alias(name) for name in USER_FIELDS]
    return rows.select("id", "change_id", "pos", "op", "executed_at", *fields)


def user_versions(changes: DataFrame) -> DataFrame:
    """Every version of each user with the time it was valid, from :func:`user_changes`.

    A version starts when a user is inserted or one of the fields changes, and ends with the next version or when the user
    is deleted. Copies of a change count once."""
    in_order = Window.partitionBy("id").orderBy("change_id", "pos")
    fields, deletes = F.struct(*USER_FIELDS), F.col("op") == "DELETE"
    rows = changes.distinct().withColumns({"_before": F.lag(fields).over(in_order), "_op": F.lag("op").over(in_order)})
    goes_on = F.coalesce(F.col("_op") != "DELETE", F.lit(False)) & fields.eqNullSafe(F.col("_before"))
    turns = rows.where(deletes | ~goes_on).withColumns({
        "valid_to": F.lead("executed_at").over(in_order),
        "version": F.count_if(~deletes).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")})
    return turns.where(~deletes).select("id", "version", *USER_FIELDS, F.col("executed_at").alias("valid_from"), "valid_to")


def median_by_group(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``n`` and the exact median of a number per group, found by counting.

    Values are counted by their whole part. Only those with the whole part on which the middle falls are sorted, so no task
    holds a group. Null groups are groups of their own."""
    whole = rows.withColumn("_whole", F.floor(value))
    counts = whole.groupBy(*groups, "_whole").agg(F.count("*").alias("_n"))
    by_group = Window.partitionBy(*groups)
    upto = F.sum("_n").over(by_group.orderBy("_whole"))
    placed = counts.withColumns({"n": F.sum("_n").over(by_group), "_before": upto - F.col("_n")})
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = placed.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low))
    keys = [*groups, "_whole"]
    near = whole.join(middle.select(*[F.col(c).alias(f"_m_{c}") for c in keys], "n", "_before"),
                      [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in keys])
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*groups, "_whole").orderBy(value))
    chosen = near.withColumn("_rank", rank).where(F.col("_rank").between(low, high))
    return chosen.groupBy(*groups, "n").agg(F.avg(value).alias("median"))


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def order_status_waits(changes: DataFrame, database: str = "shop") -> DataFrame:
    """How often and how long orders stay in a status before the next one.

    ``to_status`` is 'deleted' for orders deleted in that status, and null for those still in it, which wait until the latest
    change in the log."""
    rows = row_changes(changes, database, "order_info").where(F.col("id").isNotNull())
    deletes = F.col("op") == "DELETE"
    status = F.when(~deletes, F.get_json_object("image", "$.order_status"))
    rows = rows.select("id", "change_id", "pos", "executed_at", deletes.alias("gone"), status.alias("status")).distinct()
    rows = rows.where(F.col("gone") | F.col("status").isNotNull())
    in_order = Window.partitionBy("id").orderBy("change_id", "pos")
    state = F.struct("gone", "status")
    turns = rows.withColumn("_before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("_before")))
    stays = turns.withColumn("_next", F.lead(F.struct("gone", "status", "executed_at")).over(in_order)).where(~F.col("gone"))
    latest = changes.agg(F.max("executed_at")).scalar()
    stays = stays.select(
        F.col("status").alias("from_status"),
        F.when(F.col("_next.gone"), F.lit(DELETED)).otherwise(F.col("_next.status")).alias("to_status"),
        _seconds(F.coalesce("_next.executed_at", latest), F.col("executed_at")).alias("seconds"))
    return median_by_group(stays, ["from_status", "to_status"], "seconds").select(
        "from_status", "to_status", F.col("n").alias("stays"), F.col("median").alias("median_s"))
