"""Coupon-abuse detection over the event log.

Rule: within a five-minute window sliding by ten seconds, a device is flagged
when at least three distinct accounts took coupons on it and no item was
viewed (``clickItem``). At most one alert per device and epoch minute is
stored, the latest window winning.

Batch windows are computed from ten-second panes ("No Pane, No Gain", Li et
al., 2005): events are first reduced to one row per (device, pane), and each
pane row is copied into the windows that contain it, instead of copying every
event into 30 windows. Flags need only counts, so no per-window arrays are
built; the account count is a distinct count over (device, window, account)
triples, which spreads a busy shared device over many tasks. The evidence
lists (accounts, items, actions) are gathered afterwards for the alerts that
survive suppression only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import utc_date_from_millis
from shopstream.operators.joins import splittable_join
from shopstream.session import checkpoint_root

COUPON = "coupon"
VIEW = "clickItem"
DEFAULT_LENGTH_S = 300
DEFAULT_SLIDE_S = 10
DEFAULT_MIN_ACCOUNTS = 3


def _is(evid: str) -> Column:
    return F.coalesce(F.col("evid") == F.lit(evid), F.lit(False))


EVENT_FIELDS = ["mid", "uid", "evid", "itemid", "ts", "seq"]


def distinct_device_events(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Events with a device, one per delivery. Copies of a delivery are
    equal in every column, so a hash ``distinct`` over the needed fields is
    exact and combines map-side."""
    return events.where(F.col("mid").isNotNull()).select(*(fields or EVENT_FIELDS)).distinct()


def device_profiles(events: DataFrame) -> DataFrame:
    """Per (UTC date, device): sorted distinct accounts and items of its
    coupon events, its count of actions, and whether it viewed an item."""
    ev = distinct_device_events(events).withColumn("log_date", utc_date_from_millis("ts"))
    coupon = _is(COUPON)
    return ev.groupBy("log_date", "mid").agg(
        F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("coupon_uids"),
        F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("coupon_items"),
        F.count("evid").alias("actions"),
        F.coalesce(F.bool_or(_is(VIEW)), F.lit(False)).alias("viewed"))


def _panes_per_window(length_s: int, slide_s: int) -> int:
    if length_s <= 0 or slide_s <= 0 or length_s % slide_s:
        raise ValueError(f"window length {length_s}s must be a positive multiple of the slide {slide_s}s")
    return length_s // slide_s


def _spread_to_windows(panes: DataFrame, n: int, slide_ms: int) -> DataFrame:
    """Copy each (device, pane) row into the ``n`` windows that contain it;
    window starts are multiples of the slide since the epoch."""
    spread = panes.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    return (spread.withColumn("window_start", (F.col("pane") - F.col("_k")) * F.lit(slide_ms))
                  .drop("pane", "_k"))


def candidate_device_events(events: DataFrame, min_accounts: int) -> DataFrame:
    """Events of devices that took coupons from at least ``min_accounts``
    distinct accounts over the whole input.

    A window's accounts are a subset of its device's, so no other device can
    be flagged; dropping them first is exact and removes the bulk of the
    events before de-duplication and the window copies. The device counts
    combine partially before their shuffle.
    """
    devices = (events.where(_is(COUPON) & F.col("mid").isNotNull() & F.col("uid").isNotNull())
                     .groupBy("mid").agg(F.count_distinct("uid").alias("_accounts"))
                     .where(F.col("_accounts") >= F.lit(min_accounts)).select("mid"))
    return splittable_join(events, devices, "mid", "left_semi")


def flagged_windows(events: DataFrame, length_s: int = DEFAULT_LENGTH_S, slide_s: int = DEFAULT_SLIDE_S,
                    min_accounts: int = DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """Every (device, window) meeting the rule, with its distinct coupon
    accounts and coupon events; windows hold ``start <= ts < end`` (ms)."""
    n = _panes_per_window(length_s, slide_s)
    slide_ms = slide_s * 1000
    ev = (distinct_device_events(candidate_device_events(events, min_accounts))
          .withColumn("pane", F.floor(F.col("ts") / F.lit(slide_ms))))
    coupon = _is(COUPON)
    pane_stats = ev.groupBy("mid", "pane").agg(F.count_if(coupon).alias("_coupons"),
                                               F.bool_or(_is(VIEW)).alias("_viewed"))
    pane_accounts = ev.where(coupon & F.col("uid").isNotNull()).select("mid", "pane", "uid").distinct()
    win_stats = (_spread_to_windows(pane_stats, n, slide_ms).groupBy("mid", "window_start")
                 .agg(F.sum("_coupons").alias("coupon_events"), F.bool_or("_viewed").alias("_viewed"))
                 .where(~F.col("_viewed")))
    win_accounts = (_spread_to_windows(pane_accounts, n, slide_ms).groupBy("mid", "window_start")
                    .agg(F.count_distinct("uid").alias("accounts"))
                    .where(F.col("accounts") >= F.lit(min_accounts)))
    flagged = win_stats.join(win_accounts, ["mid", "window_start"])
    return flagged.select("mid", "window_start", (F.col("window_start") + F.lit(length_s * 1000)).alias("window_end"),
                          "accounts", F.col("coupon_events").cast("long"))


def flagged_pane_windows(panes: DataFrame, after_ms: int | None, until_ms: int, length_s: int = DEFAULT_LENGTH_S,
                         slide_s: int = DEFAULT_SLIDE_S, min_accounts: int = DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """The windows ``(mid, window_end)`` meeting the rule that end after
    ``after_ms`` and not after ``until_ms``, from one row per device and pane:
    ``mid, pane, uids`` (coupon accounts) and ``viewed``."""
    n = _panes_per_window(length_s, slide_s)
    slide_ms = slide_s * 1000
    accounts = panes.select("mid", "pane", F.explode("uids").alias("uid"))
    busy = accounts.groupBy("mid").agg(F.count_distinct("uid").alias("_n")).where(F.col("_n") >= min_accounts)

    def windows(rows: DataFrame) -> DataFrame:
        spread = _spread_to_windows(splittable_join(rows, busy.select("mid"), "mid", "left_semi"), n, slide_ms)
        end = F.col("window_start") + F.lit(length_s * 1000)
        closed = end <= F.lit(until_ms) if after_ms is None else (end > F.lit(after_ms)) & (end <= F.lit(until_ms))
        return spread.withColumn("window_end", end).where(closed).drop("window_start")

    enough = (windows(accounts).groupBy("mid", "window_end").agg(F.count_distinct("uid").alias("_n"))
              .where(F.col("_n") >= min_accounts).select("mid", "window_end"))
    viewed = windows(panes.where("viewed").select("mid", "pane")).distinct()
    return enough.join(viewed, ["mid", "window_end"], "left_anti")


def alert_id(mid: Column, ts_ms: Column) -> Column:
    """``mid || '_' || (ts div 60000)``: one id per device and epoch minute."""
    return F.concat(mid, F.lit("_"), F.floor(ts_ms / F.lit(60_000)).cast("string"))


def suppress_alerts(windows: DataFrame) -> DataFrame:
    """One alert per device and epoch minute: the window with the largest end,
    and how many flagged windows share the id."""
    with_id = windows.withColumn("alert_id", alert_id(F.col("mid"), F.col("window_end")))
    return with_id.groupBy("alert_id").agg(
        F.first("mid").alias("mid"), F.max("window_end").alias("ts"), F.count("*").alias("windows")) \
        .select("alert_id", "mid", F.floor(F.col("ts") / F.lit(60_000)).cast("long").alias("minute"), "ts", "windows")


def coupon_alerts(events: DataFrame, length_s: int = DEFAULT_LENGTH_S, slide_s: int = DEFAULT_SLIDE_S,
                  min_accounts: int = DEFAULT_MIN_ACCOUNTS) -> DataFrame:
    """Stored alerts with their evidence: sorted distinct coupon accounts and
    items, and every action of the window ordered by (ts, seq)."""
    winners = suppress_alerts(flagged_windows(events, length_s, slide_s, min_accounts))
    return attach_evidence(winners, events, length_s, slide_s)


def attach_evidence(winners: DataFrame, events: DataFrame, length_s: int = DEFAULT_LENGTH_S,
                    slide_s: int = DEFAULT_SLIDE_S) -> DataFrame:
    """Add the evidence of alerts ``(alert_id, mid, ts)`` whose window ends at
    ``ts``: sorted distinct coupon accounts and items, and every action of the
    window ordered by (ts, seq).

    The alerts' panes are joined back to the events on (device, pane), so
    each event is read only for the few alerts whose window covers it.
    """
    n = _panes_per_window(length_s, slide_s)
    slide_ms = slide_s * 1000
    needed = (winners.select("alert_id", "mid", "ts", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
                     .select("alert_id", "mid", "ts",
                             (F.floor((F.col("ts") - F.lit(length_s * 1000)) / F.lit(slide_ms))
                              + F.col("_k")).alias("pane")))
    ev = (events.where(F.col("mid").isNotNull())
                .select("mid", F.floor(F.col("ts") / F.lit(slide_ms)).alias("pane"), F.col("ts").alias("_ts"),
                        "seq", "uid", "evid", "itemid"))
    # Copies of a delivery join identically, so de-duplicating the joined
    # rows is exact and touches only events inside the alerts' windows.
    joined = needed.join(ev, ["mid", "pane"]).distinct()
    coupon = _is(COUPON)
    grouped = joined.groupBy("alert_id", "mid", "ts").agg(
        F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
        F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
        F.array_sort(F.collect_list(F.when(F.col("evid").isNotNull(),
                                           F.struct("_ts", "seq", "evid")))).alias("_events"))
    return grouped.select("alert_id", "mid", "uids", "item_ids",
                          F.transform("_events", lambda e: e["evid"]).alias("events"), "ts")


def device_areas(events: DataFrame) -> DataFrame:
    """Each device's area: that of its earliest event (ts, then seq) with one."""
    return (events.where(F.col("mid").isNotNull() & F.col("area").isNotNull())
                  .groupBy("mid").agg(F.min_by("area", F.struct("ts", "seq")).alias("area")))


def alerts_by_area_day(alerts: DataFrame, areas: DataFrame) -> DataFrame:
    """Alerts and alerting devices per device area and UTC alert date."""
    joined = alerts.select("mid", "ts").join(areas, "mid", "left")
    return joined.groupBy("area", utc_date_from_millis("ts").alias("alert_date")).agg(
        F.count("*").alias("alerts"), F.count_distinct("mid").alias("devices"))


def accounts_on_several_devices(alerts: DataFrame, min_devices: int = 2) -> DataFrame:
    """Accounts listed in one UTC day's alerts of at least ``min_devices``
    devices, with those devices and the number of alerts."""
    listed = alerts.select(utc_date_from_millis("ts").alias("alert_date"), F.explode("uids").alias("uid"), "mid")
    per_account = listed.groupBy("alert_date", "uid").agg(
        F.array_sort(F.collect_set("mid")).alias("mids"), F.count("*").alias("alerts"))
    return per_account.where(F.size("mids") >= min_devices).select(
        "alert_date", "uid", F.size("mids").cast("long").alias("devices"), "mids", "alerts")


def device_account_sharing(events: DataFrame, startups: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices used by at least ``min_accounts`` accounts on a day, across
    both logs, with their coupon events and startups that day."""
    def rows(df: DataFrame, source: str) -> DataFrame:
        evid = F.col("evid") if "evid" in df.columns else F.lit(None).cast("string")
        return (df.where(F.col("mid").isNotNull() & F.col("uid").isNotNull())
                  .select(F.lit(source).alias("_src"), "seq", "mid", "uid", "ts", evid.alias("evid")))
    both = rows(events, "event").unionByName(rows(startups, "startup")).dropDuplicates(["_src", "seq"])
    per_day = both.groupBy(utc_date_from_millis("ts").alias("log_date"), "mid").agg(
        F.count_distinct("uid").alias("accounts"),
        F.count_if((F.col("_src") == "event") & _is(COUPON)).alias("coupon_events"),
        F.count_if(F.col("_src") == "startup").alias("startups"))
    return per_day.where(F.col("accounts") >= F.lit(min_accounts))


def coupon_item_events(events: DataFrame) -> DataFrame:
    """Coupon events with an item, one per delivery, with their UTC date."""
    return (events.where(_is(COUPON) & F.col("itemid").isNotNull()).dropDuplicates(["seq"])
                  .withColumn("log_date", utc_date_from_millis("ts")))


def coupon_item_counts(events: DataFrame) -> DataFrame:
    """Coupon events, distinct takers and distinct devices per item and day."""
    return coupon_item_events(events).groupBy("log_date", "itemid").agg(
        F.count("*").alias("coupon_events"), F.count_distinct("uid").alias("accounts"),
        F.count_distinct("mid").alias("devices"))


def frequent_coupon_items(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Items taken as coupons more than ``support`` times the day's coupon
    events, with their counts.

    Counts are exact: per-(day, item) counters combine map-side, so the cost
    grows with the number of distinct items, not with the events, and the
    reported counts carry no error at all.
    """
    per_item = coupon_item_events(events).groupBy("log_date", "itemid").agg(F.count("*").alias("est_count"))
    per_day = per_item.groupBy("log_date").agg(F.sum("est_count").alias("_day_total"))
    joined = per_item.join(per_day, "log_date")
    return (joined.where(F.col("est_count") > F.col("_day_total") * F.lit(support))
                  .select("log_date", "itemid", "est_count"))


def account_device_rings(spark: SparkSession, events: DataFrame, exclude_mids: Iterable[str] = ()) -> DataFrame:
    """Connected components of the device-account graph of coupon events.

    Min-label propagation with pointer jumping: every device starts labelled
    with its own id; each round an account takes the smallest label of its
    devices, a device the smallest label of its accounts, and then the label
    of its label (always a device of the same component, never larger). The
    rounds repeat until no label changes, which labels every device with the
    smallest device id of its component. Labels are checkpointed each round
    into the shared checkpoint folder, so lineage stays short and a lost
    executor recomputes one round at most.
    """
    checkpoint_root(spark)
    excluded = list(exclude_mids)
    coupons = events.where(_is(COUPON) & F.col("mid").isNotNull())
    if excluded:
        coupons = coupons.where(~F.col("mid").isin(excluded))
    edges = coupons.where(F.col("uid").isNotNull()).select("mid", "uid").distinct().checkpoint()
    labels = coupons.select("mid").distinct().select("mid", F.col("mid").alias("label")).checkpoint()
    while True:
        account_labels = (splittable_join(edges, labels, "mid", "inner")
                          .groupBy("uid").agg(F.min("label").alias("label")))
        via_accounts = (splittable_join(edges, account_labels, "uid", "inner")
                        .groupBy("mid").agg(F.min("label").alias("_via")))
        stepped = (labels.join(via_accounts, "mid", "left")
                         .select("mid", F.least("label", F.coalesce("_via", "label")).alias("label")))
        parents = stepped.select(F.col("mid").alias("label"), F.col("label").alias("_jump"))
        updated = (splittable_join(stepped, parents, "label")
                          .select("mid", F.least("label", F.coalesce("_jump", "label")).alias("label"))
                          .checkpoint())
        changed = (updated.alias("n").join(labels.alias("o"), "mid")
                          .where(F.col("n.label") < F.col("o.label")).count())
        labels = updated
        if changed == 0:
            break
    account_labels = splittable_join(edges, labels, "mid", "inner").groupBy("uid").agg(F.min("label").alias("label"))
    ring_devices = labels.groupBy("label").agg(F.count("*").alias("ring_devices"))
    ring_accounts = account_labels.groupBy("label").agg(F.count("*").alias("ring_accounts"))
    sizes = ring_devices.join(ring_accounts, "label", "left")
    return (splittable_join(labels, sizes, "label", "inner")
                  .select("mid", F.col("label").alias("ring_id"), "ring_devices",
                          F.coalesce("ring_accounts", F.lit(0)).cast("long").alias("ring_accounts")))
