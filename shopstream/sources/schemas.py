"""Fixed schemas of the input topics and tables.

Streams never infer: each reader binds one of these schemas, so a new or
missing key in the data cannot change a job's plan between batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()


# Messages made from change records are numbered by record and row, which can take more than 64 bits. Tables
# keep this type; it also reads numbers stored as bigint.
CHANGE_NUMBER = T.DecimalType(38, 0)


def _fields(names: str, type_=S) -> list[T.StructField]:
    return [T.StructField(n, type_) for n in names.split()]


STARTUP_LOG = T.StructType(
    _fields("mid uid appid area os ch type vs") + [
        T.StructField("ts", L), T.StructField("arrival_ts", TS), T.StructField("seq", L)])

EVENT_LOG = T.StructType(
    _fields("mid uid appid area os ch type evid pgid npgid itemid") + [
        T.StructField("ts", L), T.StructField("arrival_ts", TS), T.StructField("seq", L)])

LOG_LINES = T.StructType([
    T.StructField("line_id", L), T.StructField("received_at", TS), T.StructField("body", S)])

CHANGE_LOG = T.StructType([
    T.StructField("change_id", L), T.StructField("database", S), T.StructField("table_name", S),
    T.StructField("entry_type", S), T.StructField("op", S), T.StructField("executed_at", TS),
    T.StructField("row_images", T.ArrayType(S))])

ORDER_INFO_COLUMNS = ("id province_id consignee order_comment consignee_tel order_status payment_way "
                      "user_id img_url total_amount expire_time delivery_address create_time operate_time "
                      "tracking_no parent_order_id out_trade_no trade_body").split()

ORDER_INFO = T.StructType(
    _fields(" ".join(ORDER_INFO_COLUMNS)) + [T.StructField("arrival_ts", TS), T.StructField("seq", L)])

ORDER_DETAIL = T.StructType(
    _fields("id order_id sku_name sku_id order_price img_url sku_num") + [
        T.StructField("arrival_ts", TS), T.StructField("seq", L)])

USER_INFO = T.StructType(
    _fields("id login_name user_level birthday gender") + [
        T.StructField("arrival_ts", TS), T.StructField("seq", L)])


def numbered_by_change(schema: T.StructType) -> T.StructType:
    """``schema`` for a topic that the change router fills."""
    return T.StructType([T.StructField("seq", CHANGE_NUMBER) if f.name == "seq" else f for f in schema.fields])


PROVINCES = T.StructType(_fields("id name region_name area_code"))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "startup_log": STARTUP_LOG,
    "startup_history": STARTUP_LOG,
    "event_log": EVENT_LOG,
    "log_lines": LOG_LINES,
    "collector_log": LOG_LINES,
    "change_log": CHANGE_LOG,
    "shop_changes": CHANGE_LOG,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "provinces": PROVINCES,
}
