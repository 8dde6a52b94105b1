"""Run a streaming job over an input folder to completion and return the
table it wrote.

Each replay takes a new folder under the cluster's checkpoint folder for its
checkpoint and tables, runs the job with an ``availableNow`` trigger (every
file present becomes input, in as many micro-batches as the source allows),
and reads the resulting table back the way the dashboard would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import utc_date_from_millis
from shopstream.operators.decode import decode_order_lines, valid_orders
from shopstream.operators.ingest import EVENT_TOPIC, STARTUP_TOPIC
from shopstream.operators.sales import SALE_DETAIL_COLUMNS, match_lines, with_buyer_at_storage
from shopstream.session import fresh_work_dir
from shopstream.sources.schemas import EVENT_LOG, ORDER_DETAIL, ORDER_INFO, STARTUP_LOG, USER_INFO, numbered_by_change
from shopstream.sources.sinks import stream_version, upsert_by_key
from shopstream.sources.tables import read_table, read_table_stream
from shopstream.sources.topics import read_topic
from shopstream.streaming import accounts, activity, alerts, counts, devices, history, ingest, orders, sales, sessions, users
from shopstream.streaming.runner import AVAILABLE_NOW, last_watermark_ms, run_to_completion

ACTIVE_OUTPUT = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "log_hour", "ts"]


def _state_partitions(spark: SparkSession) -> int:
    """State stores for a replay: one per core of the cluster, so a one-off
    run does not open a store per shuffle partition of a large default."""
    return max(1, spark.sparkContext.defaultParallelism)


def _daily_active_run(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    work = fresh_work_dir(spark, "daily-active")
    table, hourly = f"{work}/active_devices", f"{work}/hourly_active"
    query = activity.start_daily_active(spark, data_dir, table, f"{work}/checkpoint", AVAILABLE_NOW,
                                        hourly_path=hourly, max_files_per_trigger=max_files_per_trigger,
                                        state_partitions=_state_partitions(spark))
    run_to_completion(query)
    # Startups later than the lateness bound never reach the stream's state;
    # a backfill over the input's whole span takes them in.
    span = read_table(spark, data_dir, "startup_log").agg(
        utc_date_from_millis(F.min("ts")).alias("lo"), utc_date_from_millis(F.max("ts")).alias("hi")).first()
    if span.lo is not None:
        activity.backfill_daily_active(spark, data_dir, table, str(span.lo), str(span.hi), hourly_path=hourly)
    return table, hourly


def stream_daily_active_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-device table after streaming all startups (plus backfill)."""
    table, _ = _daily_active_run(spark, data_dir)
    return activity.read_daily_active(spark, table).select(*ACTIVE_OUTPUT)


def stream_hourly_active_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly active devices per day and hour, as the stream maintains them."""
    _, hourly = _daily_active_run(spark, data_dir)
    return activity.read_hourly_active(spark, hourly)


def backfill_daily_active_replay(spark: SparkSession, data_dir: str, from_day: str = "2024-03-04",
                                 to_day: str = "2024-03-10") -> DataFrame:
    """The rows a backfill of the day range stores in a new active-device table."""
    table = f"{fresh_work_dir(spark, 'active-backfill')}/active_devices"
    activity.backfill_daily_active(spark, data_dir, table, from_day, to_day)
    return activity.read_daily_active(spark, table).select(*ACTIVE_OUTPUT)


def _orders_run(spark: SparkSession, data_dir: str):
    work = fresh_work_dir(spark, "orders")
    paths = {name: f"{work}/{name}" for name in ("orders", "rejects", "hourly")}
    query = orders.start_orders(spark, data_dir, paths["orders"], paths["rejects"], f"{work}/checkpoint",
                                AVAILABLE_NOW, hourly_path=paths["hourly"])
    run_to_completion(query)
    return paths


def stream_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after streaming all order headers."""
    return orders.read_orders(spark, _orders_run(spark, data_dir)["orders"])


def stream_filter_counts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the rows that the active-device and order jobs receive, per day of arrival."""
    work = fresh_work_dir(spark, "filter-counts")
    for job in counts.INPUTS:
        run_to_completion(counts.start_filter_counts(spark, data_dir, job, f"{work}/{job}", f"{work}/{job}-checkpoint", AVAILABLE_NOW))
    found = [counts.read_filter_counts(spark, f"{work}/{job}", job) for job in counts.INPUTS]
    return found[0].unionByName(found[1])


def stream_hourly_revenue_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per day and hour, as the stream maintains them."""
    return orders.read_hourly_revenue(spark, _orders_run(spark, data_dir)["hourly"])


def _users_run(spark: SparkSession, data_dir: str, work: str) -> str:
    table = f"{work}/users"
    run_to_completion(users.start_user_dimension(spark, data_dir, table, f"{work}/users_checkpoint", AVAILABLE_NOW))
    return table


def stream_user_dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension after streaming all user versions."""
    table = _users_run(spark, data_dir, fresh_work_dir(spark, "users"))
    return users.read_users(spark, table).select("id", "login_name", "user_level", "birthday", "gender",
                                               F.col("seq").cast("long").alias("seq"))


def stream_sale_detail_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale-detail table after streaming users, then headers and lines."""
    work = fresh_work_dir(spark, "sale-detail")
    users_table = _users_run(spark, data_dir, work)
    table = f"{work}/sale_detail"
    run_to_completion(sales.start_sale_detail(spark, data_dir, users_table, table, f"{work}/checkpoint",
                                              AVAILABLE_NOW, state_partitions=_state_partitions(spark)))
    return sales.read_sale_details(spark, table)


def backfill_sale_detail_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that a sale-detail backfill recovers because the stream never pairs them with their header."""
    return sales.backfill_sale_detail(spark, data_dir, f"{fresh_work_dir(spark, 'sale-backfill')}/sale_detail")


def refresh_sale_buyers_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh changes in a sale-detail table whose rows still hold the
    buyer attributes known when each sale was stored."""
    work = fresh_work_dir(spark, "sale-refresh")
    versions = read_table(spark, data_dir, "user_info")
    headers = valid_orders(read_table(spark, data_dir, "order_info"))
    paired = match_lines(headers, decode_order_lines(read_table(spark, data_dir, "order_detail")), matched=None)
    stored = with_buyer_at_storage(
        paired.where("_near").withColumn("stored_at", F.greatest("_o_arrival", "_l_arrival")), versions)
    upsert_by_key(stored.select(*SALE_DETAIL_COLUMNS, "_order_seq"), f"{work}/sale_detail", stream_version(0), ["dt"])
    return sales.refresh_sale_buyers(spark, f"{work}/sale_detail", _users_run(spark, data_dir, work))


def backfill_coupon_alerts_replay(spark: SparkSession, data_dir: str, from_day: str = "2024-03-04",
                                  to_day: str = "2024-03-10") -> DataFrame:
    """The alerts that a backfill of the day range stores in a new table."""
    table = f"{fresh_work_dir(spark, 'alert-backfill')}/alerts"
    alerts.backfill_coupon_alerts(spark, data_dir, table, from_day, to_day)
    return alerts.read_alerts(spark, table)


def _alert_run(spark: SparkSession, source: str, work: str) -> DataFrame:
    table = f"{work}/alerts"
    query = run_to_completion(alerts.start_coupon_alerts(spark, source, table, f"{work}/checkpoint",
                                                         AVAILABLE_NOW, state_partitions=_state_partitions(spark)))
    last_batch = (query.lastProgress or {}).get("batchId", 0)
    alerts.flush_open_windows(spark, source, table, last_watermark_ms(query), last_batch + 1)
    return alerts.read_alerts(spark, table)


def coupon_alert_job_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table after streaming all events and closing the last windows."""
    return _alert_run(spark, data_dir, fresh_work_dir(spark, "alerts"))


def logs_to_coupon_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table filled from raw collector lines by way of the event topic."""
    work = fresh_work_dir(spark, "logs-to-alerts")
    lines = read_table_stream(spark, data_dir, "collector_log")
    run_to_completion(ingest.start_app_log_collector(spark, lines, f"{work}/topics", f"{work}/rejects",
                                                     f"{work}/archive", f"{work}/collector", AVAILABLE_NOW))
    events = read_topic(spark, EVENT_TOPIC, EVENT_LOG, options={"path": f"{work}/topics"})
    run_to_completion(ingest.start_event_store(spark, events, f"{work}/store", f"{work}/store-checkpoint", AVAILABLE_NOW))
    return _alert_run(spark, f"{work}/store", work)


def collect_app_logs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector lines as published to the startup and event topics."""
    work = fresh_work_dir(spark, "collector")
    topics = f"{work}/topics"
    run_to_completion(ingest.start_app_log_collector(spark, data_dir, topics, f"{work}/rejects", f"{work}/archive",
                                                     f"{work}/checkpoint", AVAILABLE_NOW))
    return ingest.read_routed_logs(spark, topics)


def route_db_changes_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages as published to the order, order-line and user topics."""
    work = fresh_work_dir(spark, "changes")
    topics = f"{work}/topics"
    run_to_completion(ingest.start_change_router(spark, data_dir, topics, f"{work}/checkpoint",
                                                 trigger=AVAILABLE_NOW))
    return ingest.read_change_messages(spark, topics)


def logs_to_daily_active_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-device table filled from raw collector lines by way of the startup topic."""
    work = fresh_work_dir(spark, "logs-to-active")
    run_to_completion(ingest.start_app_log_collector(spark, data_dir, f"{work}/topics", f"{work}/rejects",
                                                     f"{work}/archive", f"{work}/collector", AVAILABLE_NOW))
    startups = read_topic(spark, STARTUP_TOPIC, STARTUP_LOG, options={"path": f"{work}/topics"})
    run_to_completion(activity.start_daily_active(spark, startups, f"{work}/active", f"{work}/checkpoint",
                                                  AVAILABLE_NOW, state_partitions=_state_partitions(spark)))
    return activity.read_daily_active(spark, f"{work}/active").select(*ACTIVE_OUTPUT)


def changes_to_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table filled from database change records by way of the order topic."""
    work = fresh_work_dir(spark, "changes-to-orders")
    run_to_completion(ingest.start_change_router(spark, data_dir, f"{work}/topics", f"{work}/router",
                                                 trigger=AVAILABLE_NOW))
    headers = read_topic(spark, "order", numbered_by_change(ORDER_INFO), options={"path": f"{work}/topics"})
    run_to_completion(orders.start_orders(spark, headers, f"{work}/orders", f"{work}/rejects", f"{work}/checkpoint",
                                          AVAILABLE_NOW))
    return orders.read_orders(spark, f"{work}/orders")


def changes_to_sale_detail_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale-detail table filled from database change records by way of the order, order-line and user topics."""
    work = fresh_work_dir(spark, "changes-to-sales")
    run_to_completion(ingest.start_change_router(spark, read_table_stream(spark, data_dir, "shop_changes"),
                                                 f"{work}/topics", f"{work}/router", trigger=AVAILABLE_NOW))
    order_topic, line_topic, user_topic = (
        read_topic(spark, topic, numbered_by_change(schema), options={"path": f"{work}/topics"})
        for topic, schema in (("order", ORDER_INFO), ("order_detail", ORDER_DETAIL), ("user", USER_INFO)))
    run_to_completion(orders.start_orders(spark, order_topic, f"{work}/orders", f"{work}/rejects", f"{work}/orders-checkpoint",
                                          AVAILABLE_NOW))
    table, buyers = f"{work}/sale_detail", f"{work}/users"
    run_to_completion(sales.start_sale_detail(spark, {"order_info": order_topic, "order_detail": line_topic}, buyers, table,
                                              f"{work}/checkpoint", AVAILABLE_NOW, state_partitions=_state_partitions(spark)))
    run_to_completion(users.start_user_dimension(spark, user_topic, buyers, f"{work}/users-checkpoint", AVAILABLE_NOW))
    sales.refresh_sale_buyers(spark, table, buyers)
    return sales.read_sale_details(spark, table)


def compact_sale_details_replay(spark: SparkSession, data_dir: str, open_from: str = "2024-03-10") -> DataFrame:
    """Stored sales by day after a compaction. Buyers arrive after the sales, so the table holds many sales twice before."""
    work = fresh_work_dir(spark, "compact-sales")
    table = f"{work}/sale_detail"
    run_to_completion(sales.start_sale_detail(spark, data_dir, f"{work}/users", table, f"{work}/checkpoint", AVAILABLE_NOW,
                                              state_partitions=_state_partitions(spark)))
    sales.refresh_sale_buyers(spark, table, _users_run(spark, data_dir, work))
    sales.compact_sale_details(spark, table, open_from)
    return sales.stored_sales_by_day(spark, table, open_from)


def stream_device_registry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device registry after loading the archived startups and streaming the others."""
    work = fresh_work_dir(spark, "registry")
    devices.load_startup_archive(read_table(spark, data_dir, "startup_history"), f"{work}/devices")
    run_to_completion(devices.start_device_registry(spark, data_dir, f"{work}/devices", f"{work}/checkpoint", AVAILABLE_NOW))
    return devices.read_device_registry(spark, f"{work}/devices")


def stream_device_sessions_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table after streaming both logs."""
    work = fresh_work_dir(spark, "sessions")
    run_to_completion(sessions.start_device_sessions(spark, data_dir, f"{work}/sessions", f"{work}/checkpoint", AVAILABLE_NOW))
    return sessions.read_device_sessions(spark, f"{work}/sessions")


def changes_to_user_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user, kept from the database change records."""
    work = fresh_work_dir(spark, "user-history")
    run_to_completion(history.start_user_history(spark, data_dir, f"{work}/users", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return history.read_user_history(spark, f"{work}/users")


def mirror_shop_tables_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rows of all shop tables, kept from the database change records."""
    work = fresh_work_dir(spark, "mirror")
    run_to_completion(history.start_mirror(spark, data_dir, f"{work}/tables", f"{work}/rejects", f"{work}/checkpoint",
                                           trigger=AVAILABLE_NOW))
    return history.read_mirror(spark, f"{work}/tables")


def approx_rolling_accounts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active in the last 24 hours and 7 days at every hour, estimated from stored hourly summaries."""
    table = f"{fresh_work_dir(spark, 'accounts')}/hours"
    accounts.load_account_archive(read_table(spark, data_dir, "startup_history"), table)
    run_to_completion(accounts.start_account_summaries(spark, data_dir, table, f"{table}-checkpoint", AVAILABLE_NOW))
    return accounts.rolling_accounts(spark, table)
