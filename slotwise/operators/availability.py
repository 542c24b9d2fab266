"""Availability: full days, bookable days and slot checks.

A day is full when at least ``capacity`` live bookings (status not NULL
and not 'cancelled') are booked on it, counting from today's midnight.
The workshop is closed on Sundays and open from 09:00 to 21:00, both
ends bookable.

The fact table shrinks to at most one row per calendar day before it meets
anything else.  That side is broadcast: the calendar bounds its size,
however many bookings there are, and neither bookings nor requests are
shuffled on the booked day, where a few days hold most of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.joins import checked_broadcast
from slotwise.functions.text import binary, ci_key
from slotwise.functions.time import (check_positive, date_lit, day_start, seconds_of_day, to_date,
                                     ts_lit)

DEFAULT_CAPACITY = 8
OPEN_SECONDS = 9 * 3600
CLOSE_SECONDS = 21 * 3600
SUNDAY = 1  # dayofweek() numbering: 1 = Sunday ... 7 = Saturday
CLOSED_WEEKDAYS = (SUNDAY,)
SLOT_MINUTES = 30

SLOT_REASONS = ("past_day", "closed_weekday", "outside_hours", "fully_booked", "blocked")


def live(appointments: DataFrame) -> DataFrame:
    """Bookings that take a place: status not NULL and not 'cancelled'."""
    return appointments.where(F.col("status").isNotNull() & (F.col("status") != "cancelled"))


def booked_per_day(appointments: DataFrame, as_of, until=None) -> DataFrame:
    """(date, booked) for live bookings from today's midnight on.

    ``until`` (exclusive day) clips the range so the result is bounded.
    """
    cond = F.col("appointment_date") >= ts_lit(day_start(as_of))
    if until is not None:
        cond = cond & (F.col("appointment_date") < ts_lit(day_start(until)))
    return (live(appointments).where(cond)
            .groupBy(F.to_date("appointment_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("booked")))


def full_days(appointments: DataFrame, as_of, capacity: int = DEFAULT_CAPACITY, until=None) -> DataFrame:
    """(date, count) of full days from today on."""
    return (booked_per_day(appointments, as_of, until)
            .where(F.col("booked") >= int(capacity)).withColumnRenamed("booked", "count"))


def full_days_report(appointments: DataFrame, as_of, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Full days as 'yyyy-MM-dd' text with their live booking count, ascending."""
    return (full_days(appointments, as_of, capacity)
            .select(F.date_format("date", "yyyy-MM-dd").alias("busy_date"), F.col("count").cast("bigint"))
            .orderBy("busy_date"))


def daily_booking_load(appointments: DataFrame, as_of, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Live bookings per booked day from today on, places left and whether full."""
    cap = int(capacity)
    return (booked_per_day(appointments, as_of)
            .select("date", F.col("booked").cast("bigint"),
                    F.greatest(F.lit(cap) - F.col("booked"), F.lit(0)).cast("bigint").alias("free"),
                    (F.col("booked") >= cap).alias("full"))
            .orderBy("date"))


def upcoming_blocked_dates(blocked: DataFrame, as_of) -> DataFrame:
    """Blocked days from today on (order is free)."""
    return blocked.where(F.col("date") >= date_lit(as_of)).select("date")


def _horizon_days(spark, as_of, horizon: int) -> DataFrame:
    today = to_date(as_of)
    return spark.range(horizon).select(F.date_add(date_lit(today), F.col("id").cast("int")).alias("date"))


def bookable_days(appointments: DataFrame, as_of, horizon: int = 60,
                  capacity: int = DEFAULT_CAPACITY, blocked: DataFrame | None = None,
                  closed_weekdays: tuple[int, ...] = CLOSED_WEEKDAYS) -> DataFrame:
    """Days from today within ``horizon`` that are open (not a closed
    weekday, Sunday by default), not full and not blocked."""
    horizon = check_positive("horizon", horizon)
    end = to_date(as_of) + dt.timedelta(days=horizon)
    days = _horizon_days(appointments.sparkSession, as_of, horizon).where(
        ~F.dayofweek("date").isin(*closed_weekdays))
    # Both anti-join sides hold at most `horizon` rows: clipped to the calendar.
    full = full_days(appointments, as_of, capacity, until=end).select("date")
    days = days.join(F.broadcast(full), "date", "left_anti")
    if blocked is not None:
        b = (blocked.where((F.col("date") >= date_lit(as_of)) & (F.col("date") < date_lit(end)))
             .select("date").distinct())
        days = days.join(F.broadcast(b), "date", "left_anti")
    return days.orderBy("date")


def slot_reason(ts: Column, as_of, full_flag: Column, blocked_flag: Column,
                closed_weekdays: tuple[int, ...] = CLOSED_WEEKDAYS) -> Column:
    """First calendar rule a requested time breaks, NULL when bookable."""
    day = F.to_date(ts)
    secs = seconds_of_day(ts)
    return (F.when(day < date_lit(as_of), F.lit("past_day"))
            .when(F.dayofweek(day).isin(*closed_weekdays), F.lit("closed_weekday"))
            .when((secs < OPEN_SECONDS) | (secs > CLOSE_SECONDS), F.lit("outside_hours"))
            .when(full_flag, F.lit("fully_booked"))
            .when(blocked_flag, F.lit("blocked")))


def _flag_days(df: DataFrame, day_col: str, days: DataFrame, flag: str) -> DataFrame:
    """Flag rows on one of ``days``, which holds at most one row per calendar day."""
    marked = days.select(F.col("date").alias(day_col), F.lit(True).alias(flag))
    return df.join(F.broadcast(marked), day_col, "left")


def check_slots(requests: DataFrame, appointments: DataFrame, as_of,
                capacity: int = DEFAULT_CAPACITY, blocked: DataFrame | None = None,
                closed_weekdays: tuple[int, ...] = CLOSED_WEEKDAYS) -> DataFrame:
    """``slot_reason`` for each requested ``appointment_date`` (NULL: bookable).

    Nothing is reserved: requests never fill days for each other.  Rows
    with a NULL time are dropped.
    """
    req = requests.where(F.col("appointment_date").isNotNull()).withColumn(
        "_day", F.to_date("appointment_date"))
    full = full_days(appointments, as_of, capacity).select("date")
    out = _flag_days(req, "_day", full, "_full")
    if blocked is not None:
        b = blocked.where(F.col("date") >= date_lit(as_of)).select("date").distinct()
        out = _flag_days(out, "_day", b, "_blocked")
    else:
        out = out.withColumn("_blocked", F.lit(False))
    reason = slot_reason(F.col("appointment_date"), as_of,
                         F.coalesce(F.col("_full"), F.lit(False)),
                         F.coalesce(F.col("_blocked"), F.lit(False)), closed_weekdays)
    return out.select("request_id", "appointment_date", reason.alias("slot_reason"))


def slot_grid(appointments: DataFrame, as_of, horizon: int = 14,
              capacity: int = DEFAULT_CAPACITY, blocked: DataFrame | None = None) -> DataFrame:
    """Every half-hour slot from 09:00 to 21:00 on the next ``horizon`` days,
    with the reason it is closed (NULL: free).  ``horizon * 25`` rows."""
    horizon = check_positive("horizon", horizon)
    per_day = (CLOSE_SECONDS - OPEN_SECONDS) // (SLOT_MINUTES * 60) + 1
    today = to_date(as_of)
    end = today + dt.timedelta(days=horizon)
    slots = (appointments.sparkSession.range(horizon * per_day)
             .select((ts_lit(day_start(today))
                      + F.make_dt_interval((F.col("id") / per_day).cast("int"),
                                           F.lit(OPEN_SECONDS // 3600),
                                           ((F.col("id") % per_day) * SLOT_MINUTES).cast("int"),
                                           F.lit(0))).alias("slot")))
    slots = slots.withColumn("_day", F.to_date("slot"))
    full = full_days(appointments, as_of, capacity, until=end).select("date")
    out = _flag_days(slots, "_day", full, "_full")
    if blocked is not None:
        b = (blocked.where((F.col("date") >= date_lit(today)) & (F.col("date") < date_lit(end)))
             .select("date").distinct())
        out = _flag_days(out, "_day", b, "_blocked")
    else:
        out = out.withColumn("_blocked", F.lit(False))
    reason = slot_reason(F.col("slot"), as_of, F.coalesce(F.col("_full"), F.lit(False)),
                         F.coalesce(F.col("_blocked"), F.lit(False)))
    return out.select("slot", reason.alias("slot_reason")).orderBy("slot")


def stored_booking_slot_audit(appointments: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Live stored bookings the calendar would have refused.

    problem: closed_weekday, outside_hours, or over_capacity (on its day,
    in (created_at, id) order, after the first ``capacity`` live bookings).

    The capacity rank is skew-safe: ``row_number() <= capacity`` is planned
    with a partial per-task group limit before the shuffle, so a peak day
    ships at most ``capacity`` rows per task.  The resulting per-day
    cut-off (one row per day that reached capacity) is then joined back.
    """
    cap = int(capacity)
    lv = live(appointments).withColumn("_day", F.to_date("appointment_date"))
    order = Window.partitionBy("_day").orderBy("created_at", "id")
    first = (lv.select("_day", "created_at", "id")
             .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= cap))
    cutoff = (first.where(F.col("_rn") == cap)
              .select("_day", F.col("created_at").alias("_cut_at"), F.col("id").alias("_cut_id")))
    joined = lv.join(F.broadcast(cutoff), "_day", "left")
    over = (F.col("_cut_at").isNotNull()
            & ((F.col("created_at") > F.col("_cut_at"))
               | ((F.col("created_at") == F.col("_cut_at")) & (F.col("id") > F.col("_cut_id")))))
    secs = seconds_of_day(F.col("appointment_date"))
    problem = (F.when(F.dayofweek("_day") == SUNDAY, F.lit("closed_weekday"))
               .when((secs < OPEN_SECONDS) | (secs > CLOSE_SECONDS), F.lit("outside_hours"))
               .when(over, F.lit("over_capacity")))
    return (joined.select("id", "appointment_date", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def service_daily_load(appointments: DataFrame, as_of) -> DataFrame:
    """Live bookings per booked day (from today on) and service group.

    Services group case-, accent- and trailing-space-blind, labelled by
    the smallest spelling, to plan staff per service.  Ordered by date,
    then bookings descending, then service.
    """
    return (live(appointments).where(F.col("appointment_date") >= ts_lit(day_start(as_of)))
            .groupBy(F.to_date("appointment_date").alias("date"), ci_key(F.col("service")).alias("_k"))
            .agg(F.min(binary(F.col("service"))).alias("service"), F.count(F.lit(1)).alias("booked"))
            .select("date", "service", "booked")
            .orderBy("date", F.desc("booked"), "service"))


def blocked_day_bookings(appointments: DataFrame, blocked: DataFrame, as_of) -> DataFrame:
    """Live bookings from today's midnight on that fall on a blocked day,
    with the contact fields and the block's reason, ordered by booked time.

    The calendar hides blocked days, but bookings stored before a day was
    blocked are never checked against it; this lists whom to contact.
    Blocked days are a small reference table, broadcast after a size
    check, so the bookings are not shuffled.
    """
    days = checked_broadcast(
        blocked.where(F.col("date").isNotNull() & (F.col("date") >= date_lit(as_of)))
        .groupBy(F.col("date").alias("_day")).agg(F.min("reason").alias("block_reason")))
    return (live(appointments).where(F.col("appointment_date") >= ts_lit(day_start(as_of)))
            .join(days, F.to_date("appointment_date") == F.col("_day"))
            .select("id", "appointment_date", "client_name", "client_phone", "service", "block_reason")
            .orderBy("appointment_date", "id"))
