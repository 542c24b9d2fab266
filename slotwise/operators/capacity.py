"""What the workshop can hold: a new day for bookings beyond capacity, and cars present at once.

Both carry a number along the calendar: bookings that wait for a place, cars
that stay overnight. Bookings are summed up by day or by moment first, so what is
carried runs over one row per calendar day, however many bookings there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.joins import checked_broadcast
from slotwise.functions.text import ci_key
from slotwise.functions.time import check_positive, date_lit, day_start, to_date, ts_lit
from slotwise.operators.availability import CLOSED_WEEKDAYS, DEFAULT_CAPACITY, live
from slotwise.operators.ordering import number_rows


def _places(booked: DataFrame, blocked: DataFrame, first: dt.date, capacity: int) -> DataFrame:
    """One row for each day that moved bookings may need: date, ``booked``, ``places`` and ``moving``.

    The calendar goes on after the last booked day until everything that may
    move has found an open day.
    """
    ends = booked.agg(F.max("date").alias("last"), F.sum("booked").alias("n")).first()
    closed = blocked.where(F.col("date") >= date_lit(first)).select("date").distinct()
    weeks = -(-(ends.n or 0) // capacity) // (7 - len(CLOSED_WEEKDAYS)) + 1
    days = ((ends["last"] or first) - first).days + 7 * weeks + closed.count() + 1
    calendar = booked.sparkSession.range(days).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("date"))
    places = F.when(F.dayofweek("date").isin(*CLOSED_WEEKDAYS) | F.col("closed").isNotNull(), 0).otherwise(capacity)
    return (calendar.join(booked, "date", "left").join(closed.withColumn("closed", F.lit(True)), "date", "left")
            .select("date", F.coalesce("booked", F.lit(0)).alias("booked"), places.alias("places"))
            .withColumn("moving", F.greatest(F.col("booked") - F.col("places"), F.lit(0))))


def overflow_rebooking_plan(appointments: DataFrame, blocked: DataFrame, as_of, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """A new day for every live booking from today on that its own day cannot hold.

    A day keeps its first bookings by created_at and id. The others wait in
    line, by booked day, created_at and id, and each later day takes as many
    from the front as it has places left. With ``waiting`` the bookings that
    have joined the line before a day, and ``free`` the places up to that day,
    ``free + min(waiting - free)`` of them are placed by its end, the minimum
    taken over all days so far: a running minimum instead of a loop over days.

    Returns id, appointment_date and ``new_day``. Bookings are numbered by a
    range sort, so a day that holds a large share of them is split.
    """
    capacity, today = check_positive("capacity", capacity), to_date(as_of)
    coming = live(appointments).where(F.col("appointment_date") >= ts_lit(day_start(today))).select(
        "id", "appointment_date", "created_at", F.to_date("appointment_date").alias("date"))
    numbered = number_rows(coming, ["date", "created_at", "id"], name="place")
    booked = numbered.groupBy("date").agg(F.count(F.lit(1)).alias("booked"))

    # One row per calendar day: a window over all of them is no bottleneck.
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    line = _places(booked, blocked, today, capacity).withColumns({
        "earlier": F.coalesce(F.sum("booked").over(before), F.lit(0)),
        "waiting": F.coalesce(F.sum("moving").over(before), F.lit(0)),
        "free": F.sum(F.greatest(F.col("places") - F.col("booked"), F.lit(0))).over(until)})
    line = line.withColumn("placed", F.col("free") + F.min(F.col("waiting") - F.col("free")).over(until))
    line = line.withColumn("placed_before", F.coalesce(F.lag("placed").over(Window.orderBy("date")), F.lit(0)))

    taken = line.where("placed > placed_before").select(F.col("date").alias("new_day"), F.explode(
        F.sequence(F.col("placed_before") + 1, F.col("placed"))).alias("turn"))
    full = line.where("moving > 0").select("date", "places", "earlier", "waiting")
    moving = numbered.join(checked_broadcast(full), "date").withColumn(
        "in_day", F.col("place") - F.col("earlier") - F.col("places")).where("in_day > 0")
    return moving.withColumn("turn", F.col("waiting") + F.col("in_day")).join(taken, "turn").select(
        "id", "appointment_date", "new_day")


def workshop_occupancy(appointments: DataFrame, minutes: dict[str, int], other_minutes: int) -> DataFrame:
    """The most cars in the workshop at once on each date, and since when.

    A live booking's car stays for the ``minutes`` of its service (names
    compare without case, accents and trailing spaces) or ``other_minutes``,
    the end excluded. Arrivals and departures are summed up by moment, which
    combines before the shuffle; each date then adds up its own moments,
    starting from the cars that were there at midnight.

    Returns date, ``peak_cars`` and ``peak_from``; dates without a car are left out.
    """
    stay = F.lit(check_positive("other_minutes", other_minutes))
    for service, length in minutes.items():
        stay = F.when(ci_key(F.col("service")) == ci_key(F.lit(service)), check_positive(service, length)).otherwise(stay)
    start = F.col("appointment_date")
    end = start + F.make_dt_interval(mins=stay)
    moments = live(appointments).select(F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias(
        "e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))

    order = Window.orderBy("date")          # one row per date
    days = moments.groupBy(F.to_date("at").alias("date")).agg(F.sum("change").alias("change")).select(
        "date", F.sum("change").over(order).alias("left"), F.lead("date").over(order).alias("next"))
    # Cars that stay overnight are there on all dates up to the next change.
    overnight = days.where("left > 0").select(
        F.explode(F.sequence(F.date_add("date", 1), "next")).alias("date"), F.col("left").alias("cars"))
    midnight = days.select("date").union(overnight.select("date")).distinct().join(overnight, "date", "left").select(
        "date", F.col("date").cast("timestamp_ntz").alias("at"), F.coalesce("cars", F.lit(0)).alias("change"))
    present = moments.select(F.to_date("at").alias("date"), "at", "change").union(midnight).groupBy("date", "at").agg(
        F.sum("change").alias("change")).withColumn("cars", F.sum("change").over(Window.partitionBy("date").orderBy("at")))
    return present.groupBy("date").agg(
        F.max("cars").alias("peak_cars"), F.min_by("at", F.struct(-F.col("cars"), "at")).alias("peak_from")).where("peak_cars > 0")
