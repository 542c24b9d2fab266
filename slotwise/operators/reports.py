"""Dashboard reports over the visit log and the booking table.

The overview's counters come from one aggregate over the last week's rows
of each table and its row count, which reads no column; a daily series is
one grouped aggregate joined to a generated calendar instead of one query
per day.

Two time axes matter: visit reports use ``visit_time``; booking reports use
``created_at`` (when the booking was made), not the booked time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.text import binary, ci_key, digits
from slotwise.operators.ordering import flag_recent_repeat, with_neighbour
from slotwise.functions.time import (check_positive, date_lit, day_start, in_days, on_day,
                                     to_date, ts_lit)

OVERVIEW_COLUMNS = ("visits_today", "visits_week", "total_visits",
                    "appointments_today", "total_appointments", "unique_visitors")


def _week_start(as_of, days: int = 7) -> dt.datetime:
    return day_start(to_date(as_of) - dt.timedelta(days=days))


def _recent_and_total(table: DataFrame, recent, total: str, aggs: dict) -> DataFrame:
    """One row: ``aggs`` over the rows that meet ``recent``, and the table's row count.

    The condition reaches the scan; the row count reads no column, only the
    files' own counts.
    """
    some = table.where(recent).agg(*[agg.alias(name) for name, agg in aggs.items()])
    return some.crossJoin(table.agg(F.count(F.lit(1)).alias(total)))


def _visit_row(visits: DataFrame, as_of, with_visitors: bool) -> DataFrame:
    aggs = {"visits_today": F.count_if(on_day(F.col("visit_time"), as_of)), "visits_week": F.count(F.lit(1))}
    if with_visitors:
        aggs["unique_visitors"] = F.count_distinct(ci_key(F.col("ip_address")))
    return _recent_and_total(visits, F.col("visit_time") >= ts_lit(_week_start(as_of)), "total_visits", aggs)


def visit_counts(visits: DataFrame, as_of) -> DataFrame:
    """Visits today, since midnight seven days ago (no upper bound), and in total."""
    return _visit_row(visits, as_of, False).select("visits_today", "visits_week", "total_visits")


def unique_visitors(visits: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Distinct addresses since midnight ``days`` days ago, compared case-,
    accent- and trailing-space-blind.  NULL addresses are not visitors."""
    since = ts_lit(_week_start(as_of, days))
    return (visits.where(F.col("visit_time") >= since)
            .agg(F.count_distinct(ci_key(F.col("ip_address"))).alias("unique_visitors")))


def approx_unique_visitors(visits: DataFrame, as_of, days: int = 7,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``unique_visitors`` for very large logs.

    The sketch merges map-side, so no shuffle carries addresses, and its
    state is a few kilobytes whatever the log size.
    """
    since = ts_lit(_week_start(as_of, days))
    return (visits.where(F.col("visit_time") >= since)
            .agg(F.approx_count_distinct(_sketch_key(F.col("ip_address")), rsd)
                 .cast("double").alias("unique_visitors_estimate")))


def _sketch_key(col):
    # The sketch hashes collated strings by their collation key, so it sees
    # the same visitors as the exact count.
    return ci_key(col)


def appointment_counts(appointments: DataFrame, as_of) -> DataFrame:
    """Bookings created today and all bookings, every status included."""
    return _recent_and_total(appointments, on_day(F.col("created_at"), as_of), "total_appointments",
                             {"appointments_today": F.count(F.lit(1))})


def overview_report(visits: DataFrame, appointments: DataFrame, as_of) -> DataFrame:
    """The dashboard's six counters in one row."""
    return (_visit_row(visits, as_of, True).crossJoin(appointment_counts(appointments, as_of))
            .select(*OVERVIEW_COLUMNS))


def _calendar(spark, first_day: dt.date, days: int, name: str = "date") -> DataFrame:
    return spark.range(days).select(
        F.date_add(date_lit(first_day), F.col("id").cast("int")).alias(name))


def daily_visits(visits: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Zero-filled series of visits and unique visitors, oldest day first.

    The time filter reaches the scan; the grouped result has at most
    ``days`` rows, which bounds the broadcast into the calendar join.
    """
    days = check_positive("days", days)
    today = to_date(as_of)
    first = today - dt.timedelta(days=days - 1)
    per_day = (visits.where(in_days(F.col("visit_time"), first, today))
               .groupBy(F.to_date("visit_time").alias("date"))
               .agg(F.count(F.lit(1)).alias("visits"),
                    F.count_distinct(ci_key(F.col("ip_address"))).alias("unique_visitors")))
    return (_calendar(visits.sparkSession, first, days)
            .join(F.broadcast(per_day), "date", "left")
            .select("date",
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce("unique_visitors", F.lit(0)).cast("bigint").alias("unique_visitors"))
            .orderBy("date"))


def approx_daily_visits(visits: DataFrame, as_of, days: int = 30, rsd: float = 0.01) -> DataFrame:
    """Daily series with exact visits and a HyperLogLog++ unique-visitor estimate."""
    days = check_positive("days", days)
    today = to_date(as_of)
    first = today - dt.timedelta(days=days - 1)
    per_day = (visits.where(in_days(F.col("visit_time"), first, today))
               .groupBy(F.to_date("visit_time").alias("date"))
               .agg(F.count(F.lit(1)).alias("visits"),
                    F.approx_count_distinct(_sketch_key(F.col("ip_address")), rsd)
                    .alias("unique_visitors_estimate")))
    return (_calendar(visits.sparkSession, first, days)
            .join(F.broadcast(per_day), "date", "left")
            .select("date",
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce("unique_visitors_estimate", F.lit(0)).cast("double")
                    .alias("unique_visitors_estimate"))
            .orderBy("date"))


def daily_appointments(appointments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Zero-filled series of bookings created per day, any status."""
    days = check_positive("days", days)
    today = to_date(as_of)
    first = today - dt.timedelta(days=days - 1)
    per_day = (appointments.where(in_days(F.col("created_at"), first, today))
               .groupBy(F.to_date("created_at").alias("date"))
               .agg(F.count(F.lit(1)).alias("appointments")))
    return (_calendar(appointments.sparkSession, first, days)
            .join(F.broadcast(per_day), "date", "left")
            .select("date", F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"))
            .orderBy("date"))


def service_ranking(appointments: DataFrame) -> DataFrame:
    """Bookings per service over all time, largest first.

    Spellings equal under the case/accent/trailing-space-blind collation
    form one group, labelled by the smallest spelling in code-point order.
    Partial aggregation collapses a hot service before the shuffle.
    """
    return (appointments
            .groupBy(ci_key(F.col("service")).alias("_k"))
            .agg(F.min(binary(F.col("service"))).alias("service"), F.count(F.lit(1)).alias("count"))
            .select("service", "count")
            .orderBy(F.desc("count"), F.asc("service")))


def _check_limit(limit: int) -> int:
    limit = int(limit)
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return limit


def latest_appointments(appointments: DataFrame, limit: int = 10) -> DataFrame:
    """Whole rows with the latest booked times, newest first, ties by id.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps only
    ``limit`` rows before anything moves.
    """
    return appointments.orderBy(F.desc("appointment_date"), F.desc("id")).limit(_check_limit(limit))


def recent_inserts(appointments: DataFrame, limit: int = 5) -> DataFrame:
    """The highest ids with the columns the table check lists."""
    return (appointments.orderBy(F.desc("id")).limit(_check_limit(limit))
            .select("id", "client_name", "client_phone", "service", "appointment_date", "status"))


def overview_history(visits: DataFrame, appointments: DataFrame, start, end) -> DataFrame:
    """The six overview counters as read at noon on each day from ``start`` to ``end``.

    Instead of re-running the overview per day: one pass gives each
    visitor's last visit day (a visitor counts for day D exactly when its
    last visit is on or after D - 7); it and the per-day counts read only
    the window of days, and the grand total is a row count that reads no column.
    Both shrink to one row per day; suffix sums over the short day spine
    give the week counters.  Rows outside the spine are clamped to its
    ends, so the spine length is bounded by the requested range.
    """
    first, last = to_date(start), to_date(end)
    if last < first:
        raise ValueError("end must not be before start")
    spark = visits.sparkSession
    lo = first - dt.timedelta(days=7)
    n_days = (last - lo).days + 1

    def clamp(day_col):
        return F.least(F.greatest(day_col, date_lit(lo)), date_lit(last))

    vday = F.to_date("visit_time")
    # Per-day counts: their day filters reach the scan, so only the window
    # of days is read.
    window = visits.where(F.col("visit_time") >= ts_lit(day_start(lo)))
    per_day = (window.groupBy(vday.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    exact = (per_day.where(F.col("day").between(date_lit(first), date_lit(last)))
             .select(F.col("day"), F.col("n").alias("today_n")))
    clamped = per_day.groupBy(clamp(F.col("day")).alias("day")).agg(F.sum("n").alias("n"))
    # A visitor last seen before the window counts for none of its days.
    last_seen = (window.where(F.col("ip_address").isNotNull())
                 .groupBy(ci_key(F.col("ip_address")).alias("_k"))
                 .agg(F.max(vday).alias("day"))
                 .groupBy(clamp(F.col("day")).alias("day")).agg(F.count(F.lit(1)).alias("u")))
    # A plain row count reads no column, only the files' row counts.
    totals = visits.agg(F.count(F.lit(1)).alias("total_visits"))
    booked = (appointments.where(in_days(F.col("created_at"), first, last))
              .groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("a")))
    a_total = appointments.agg(F.count(F.lit(1)).alias("total_appointments"))

    spine = _calendar(spark, lo, n_days, "day")
    suffix = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (spine.join(F.broadcast(clamped), "day", "left").join(F.broadcast(last_seen), "day", "left")
            .select("day",
                    F.sum(F.coalesce("n", F.lit(0))).over(suffix).alias("week_n"),
                    F.sum(F.coalesce("u", F.lit(0))).over(suffix).alias("week_u")))
    days = _calendar(spark, first, (last - first).days + 1, "date")
    return (days
            .join(F.broadcast(sums), F.col("day") == F.date_sub("date", 7), "left").drop("day")
            .join(F.broadcast(exact).withColumnRenamed("day", "date"), "date", "left")
            .join(F.broadcast(booked).withColumnRenamed("day", "date"), "date", "left")
            .crossJoin(totals).crossJoin(a_total)
            .select("date",
                    F.coalesce("today_n", F.lit(0)).cast("bigint").alias("visits_today"),
                    F.coalesce("week_n", F.lit(0)).cast("bigint").alias("visits_week"),
                    F.col("total_visits").cast("bigint"),
                    F.coalesce("a", F.lit(0)).cast("bigint").alias("appointments_today"),
                    F.col("total_appointments").cast("bigint"),
                    F.coalesce("week_u", F.lit(0)).cast("bigint").alias("unique_visitors"))
            .orderBy("date"))


def referrer_report(visits: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Visits and unique visitors per referring page over the last ``days`` days.

    The visit log stores the referer (``page_visited``, 'Direct' when none)
    but no dashboard reads it; this shows which pages bring traffic.
    Ordered by visits descending, then page.
    """
    days = check_positive("days", days)
    today = to_date(as_of)
    first = today - dt.timedelta(days=days - 1)
    return (visits.where(in_days(F.col("visit_time"), first, today))
            .groupBy("page_visited")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct(ci_key(F.col("ip_address"))).alias("unique_visitors"))
            .orderBy(F.desc("visits"), F.asc_nulls_first("page_visited")))


def conversion_report(visits: DataFrame, appointments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per day: visits, unique visitors, bookings created and bookings per
    unique visitor (NULL on days without visitors), oldest day first.

    Both sides are the zero-filled daily series (``days`` rows each), so
    the join is bounded by the calendar.
    """
    v = daily_visits(visits, as_of, days)
    a = daily_appointments(appointments, as_of, days)
    return (v.join(F.broadcast(a), "date")
            .select("date", "visits", "unique_visitors", "appointments",
                    F.when(F.col("unique_visitors") > 0,
                           F.col("appointments") / F.col("unique_visitors")).alias("bookings_per_visitor"))
            .orderBy("date"))


def has_address() -> Column:
    """Whether a stored visit names its visitor; the log writes "unknown" where the address was missing."""
    return F.col("ip_address").isNotNull() & (F.col("ip_address") != "unknown")


def top_visitors(visits: DataFrame, as_of, days: int = 7, limit: int = 10) -> DataFrame:
    """The ``limit`` addresses with the most visits since midnight ``days``
    days ago, to spot crawlers.  Addresses group case-, accent- and
    trailing-space-blind, labelled by the smallest spelling; each row
    carries its first and last visit.  The grouped aggregate combines
    map-side, so one address holding a large share of the log ships one
    partial row per task.
    """
    since = ts_lit(_week_start(as_of, days))
    return (visits.where((F.col("visit_time") >= since) & has_address())
            .groupBy(ci_key(F.col("ip_address")).alias("_k"))
            .agg(F.min(binary(F.col("ip_address"))).alias("ip_address"),
                 F.count(F.lit(1)).alias("visits"),
                 F.min("visit_time").alias("first_visit"), F.max("visit_time").alias("last_visit"))
            .select("ip_address", "visits", "first_visit", "last_visit")
            .orderBy(F.desc("visits"), F.asc("ip_address"))
            .limit(_check_limit(limit)))


def visitor_sessions(visits: DataFrame, as_of, days: int = 30, gap_minutes: int = 30) -> DataFrame:
    """Zero-filled daily series of visits and sessions, oldest day first.

    A visit starts a session when the same visitor (address compared
    case-, accent- and trailing-space-blind) has no visit in the
    ``gap_minutes`` before it.  Sessions count on the day they start.
    Visits without an address are counted as visits but cannot be tied
    to a visitor, so they start no session.  Visits up to one gap before
    the first day are read too, so a session running over midnight into
    the first day is not counted again.
    """
    days = check_positive("days", days)
    today = to_date(as_of)
    first = today - dt.timedelta(days=days - 1)
    lead_in = day_start(first) - dt.timedelta(minutes=int(gap_minutes))
    window = visits.where((F.col("visit_time") >= ts_lit(lead_in))
                          & (F.col("visit_time") < ts_lit(day_start(today) + dt.timedelta(days=1))))
    addressed = window.where(has_address()).select("id", "visit_time", "ip_address")
    starts = (flag_recent_repeat(addressed, [(ci_key(F.col("ip_address")), "_visitor")], "visit_time", "id",
                                 int(gap_minutes) * 60, "_repeat")
              .where(~F.col("_repeat") & (F.col("visit_time") >= ts_lit(day_start(first))))
              .groupBy(F.to_date("visit_time").alias("date")).agg(F.count(F.lit(1)).alias("sessions")))
    per_day = (window.where(F.col("visit_time") >= ts_lit(day_start(first)))
               .groupBy(F.to_date("visit_time").alias("date")).agg(F.count(F.lit(1)).alias("visits")))
    return (_calendar(visits.sparkSession, first, days)
            .join(F.broadcast(per_day), "date", "left").join(F.broadcast(starts), "date", "left")
            .select("date", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
            .orderBy("date"))


def page_flow(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Which page visitors open next, and how often they leave.

    A page is ``page_visited`` without its query, '' if it is NULL.
    ``next_page`` is the page of the visitor's following visit (by time, then id)
    if it comes within ``gap_minutes``, else NULL: the visitor left.  ``share`` is
    relative to all visits of the page.  Visits without an address or a
    time are left out.  A visitor's visits are sorted a day at a time, so a
    crawler with a large share of the log is spread over its days.
    """
    gap = F.make_dt_interval(mins=F.lit(check_positive("gap_minutes", gap_minutes)))
    page = F.coalesce(F.substring_index("page_visited", "?", 1), F.lit(""))
    seen = visits.where("ip_address is not null and visit_time is not null").select(
        ci_key(F.col("ip_address")).alias("visitor"), "visit_time", "id", page.alias("page"))
    followed = with_neighbour(seen, "visitor", "visit_time", ["page", "visit_time"], "next", after=True, tie="id")
    counts = followed.groupBy("page", F.when(F.col("next.visit_time") <= F.col("visit_time") + gap, F.col("next.page")).alias(
        "next_page")).agg(F.count(F.lit(1)).alias("visits"))
    return counts.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("page")))


def booking_lead_time(appointments: DataFrame) -> DataFrame:
    """How many days ahead bookings are made, per service group.

    Lead time is the number of calendar days from creation to the booked
    day.  Per group (services compared case-, accent- and trailing-space-
    blind, labelled by the smallest spelling): bookings, mean, exact
    median and 90th percentile (linear interpolation), minimum and
    maximum.  The exact percentile keeps a count per distinct lead time,
    which merges map-side and stays small (lead times are whole days).
    Ordered by bookings descending, then service.
    """
    lead = F.datediff(F.to_date("appointment_date"), F.to_date("created_at"))
    return (appointments.where(F.col("appointment_date").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(ci_key(F.col("service")).alias("_k"))
            .agg(F.min(binary(F.col("service"))).alias("service"),
                 F.count(F.lit(1)).alias("bookings"),
                 F.avg(lead).alias("mean_days"),
                 F.percentile(lead, 0.5).alias("median_days"),
                 F.percentile(lead, 0.9).alias("p90_days"),
                 F.min(lead).alias("min_days"), F.max(lead).alias("max_days"))
            .select("service", "bookings", "mean_days", "median_days", "p90_days", "min_days", "max_days")
            .orderBy(F.desc("bookings"), F.asc("service")))


def repeat_customers(appointments: DataFrame) -> DataFrame:
    """How many customers booked once, twice, ... over all time.

    A customer is a phone number reduced to its digits; one without digits
    names nobody and is left out.  One row per
    bookings-per-customer value: the number of customers and their share
    of all customers, ordered by bookings.  Both steps are grouped counts
    that combine map-side, so a phone with very many bookings is never
    gathered in one task.
    """
    per_customer = (appointments.where(F.col("client_phone").rlike("[0-9]"))
                    .groupBy(digits(F.col("client_phone")).alias("_phone"))
                    .agg(F.count(F.lit(1)).alias("bookings")))
    dist = per_customer.groupBy("bookings").agg(F.count(F.lit(1)).alias("customers"))
    total = dist.agg(F.sum("customers").alias("_all"))
    return (dist.crossJoin(F.broadcast(total))
            .select(F.col("bookings").cast("bigint"), F.col("customers").cast("bigint"),
                    (F.col("customers") / F.col("_all")).alias("share"))
            .orderBy("bookings"))


def customer_directory(appointments: DataFrame, as_of) -> DataFrame:
    """One row per customer (phone digits) for whoever answers the phone.

    Name and car come from the latest booking; ``last_appointment`` and
    ``next_appointment`` look only at live bookings before and from
    ``as_of``.  One aggregate that combines map-side, so a phone with very
    many bookings is never gathered in one task.
    """
    booked = F.col("appointment_date")
    live = F.col("status") != "cancelled"
    now = ts_lit(as_of)
    latest = F.max_by(F.struct("client_name", "car_brand", "car_model"), F.struct("created_at", "id"))
    return (appointments.where(F.col("client_phone").rlike("[0-9]"))
            .groupBy(digits(F.col("client_phone")).alias("phone"))
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("bookings"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled"),
                 F.max(F.when(live & (booked < now), booked)).alias("last_appointment"),
                 F.min(F.when(live & (booked >= now), booked)).alias("next_appointment"))
            .select("phone", "_latest.*", "bookings", "cancelled", "last_appointment", "next_appointment"))
