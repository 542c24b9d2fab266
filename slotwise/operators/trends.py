"""What bookings and traffic do over time: forecast, waiting times, loyalty and lasting shifts.

Each first sums the rows up by day, month or age, which combines before the
shuffle. Whatever needs the order of days then runs over those sums.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.text import binary, ci_key, digits
from slotwise.functions.time import check_positive, date_lit, day_start, in_days, micros_since_epoch, to_date, ts_lit
from slotwise.operators.storage import status_timeline

DAY_MICROS = 86_400_000_000

# How far one day moves the level and its weekday's difference from it.
LEVEL_WEIGHT = 0.15
WEEKDAY_WEIGHT = 0.05
FIRST_DAYS = 14


def booking_forecast(appointments: DataFrame, as_of, horizon: int = 7) -> DataFrame:
    """Bookings to expect for each service on each of the next ``horizon`` days, today included.

    Exponential smoothing with a weekly season: the level starts at the mean
    of the first two weeks, and every day up to yesterday moves it and the
    difference of its weekday. All series start on the first day with any
    booking, so a service asked for once is expected rarely.

    Services group without case, accents and trailing spaces, named by their
    smallest spelling. Returns service, date and ``expected``, at least 0.
    """
    today, horizon = to_date(as_of), check_positive("horizon", horizon)
    past = appointments.where(F.col("created_at") < ts_lit(day_start(today)))
    by_day = past.groupBy(ci_key(F.col("service")).alias("key"), F.to_date("created_at").alias("day")).agg(
        F.min(binary(F.col("service"))).alias("service"), F.count("*").alias("n"))
    series = by_day.groupBy("key").agg(F.min("service").alias("service"), F.sort_array(F.collect_list(F.struct("day", "n"))).alias("counts"))
    start = past.agg(F.to_date(F.min("created_at")).alias("start"))     # one row
    days = F.sequence("start", F.date_sub(date_lit(today), 1))
    early = F.filter("counts", lambda c: c["day"] < F.date_add("start", FIRST_DAYS))
    level = F.aggregate(early, F.lit(0.0), lambda total, c: total + c["n"]) / F.least(F.size(days), F.lit(FIRST_DAYS))

    def state(level, weekdays, at):
        return F.struct(level.alias("level"), weekdays.alias("weekdays"), at.alias("at"))

    def moved(s, day):
        # ``weekdays`` begins with the day's own; ``at`` is the next day with bookings.
        entry = F.get("counts", s["at"])
        booked = F.coalesce(entry["day"] == day, F.lit(False))
        n, own = F.when(booked, entry["n"]).otherwise(0), F.get(s["weekdays"], F.lit(0))
        level = s["level"] + LEVEL_WEIGHT * (n - own - s["level"])
        return state(level, F.concat(F.slice(s["weekdays"], 2, 6), F.array(own + WEEKDAY_WEIGHT * (n - level - own))),
                     s["at"] + booked.cast("int"))

    smoothed = series.join(F.broadcast(start)).select("service", F.aggregate(
        days, state(level, F.array_repeat(F.lit(0.0), 7), F.lit(0)), moved).alias("s"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead")
    return smoothed.select("service", "s", ahead).select(
        "service", F.date_add(date_lit(today), F.col("ahead")).alias("date"),
        F.greatest(F.col("s.level") + F.get("s.weekdays", F.col("ahead") % 7), F.lit(0.0)).alias("expected"))


def status_survival(appointments: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The share of bookings that stay pending longer than each number of days.

    Bookings still pending at ``as_of`` count as at risk up to their age, by
    the Kaplan-Meier estimate; leaving them out would make the wait look
    shorter than it is. Bookings that were never pending, or only later, take
    no part.

    Returns ``days`` (full days from creation, only those on which a booking
    ended pending), ``at_risk``, ``ended`` and ``still_pending``.
    """
    now = ts_lit(as_of)
    periods = status_timeline(appointments.where(F.col("created_at") <= now), changes)
    first = periods.groupBy("id").agg(F.min_by(F.struct("status", "valid_from", "valid_to"), "valid_from").alias("p")).select(
        "p.*").where("status = 'pending'")
    over = F.coalesce(F.col("valid_to") <= now, F.lit(False))
    waited = micros_since_epoch(F.when(over, F.col("valid_to")).otherwise(now)) - micros_since_epoch(F.col("valid_from"))
    ages = first.groupBy(F.floor(waited / DAY_MICROS).cast("int").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(over).alias("ended"))
    # One row per age in days.
    older = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.withColumn("at_risk", F.sum("n").over(older)).where("ended > 0").select(
        "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("still_pending"))


def customer_retention(appointments: DataFrame) -> DataFrame:
    """How many of each month's new customers booked in that month and in later ones.

    A customer is a phone's digits, new in the month of the first booking.
    The bookings are read once: each customer keeps the set of months with a
    booking, however many there were.

    Returns ``first_month``, ``months_later``, ``customers`` and their ``share`` of
    all customers new in that month.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    active = appointments.where(F.col("client_phone").rlike("[0-9]") & F.col("created_at").isNotNull()).groupBy(
        digits(F.col("client_phone")).alias("phone")).agg(F.collect_set(month).alias("months"))
    counts = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("customers"))
    new = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("first_month"),
                         "months_later", "customers", (F.col("customers") / new).alias("share"))


def level_stretches(counts: list[int], min_days: int, penalty: float) -> list[int]:
    """Where each stretch of the cheapest division of ``counts`` starts; see ``traffic_shifts``."""
    middle = round(sum(counts) / len(counts))
    sums, squares = [0], [0]
    for n in counts:
        sums.append(sums[-1] + n - middle)
        squares.append(squares[-1] + (n - middle) ** 2)

    def spread(a: int, b: int) -> float:
        return squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)

    whole = spread(0, len(counts))
    # The best division of the first ``end`` days: cost, stretches and start of the last one.
    best = {0: (-penalty * whole, 0, 0)}
    for end in range(min(min_days, len(counts)), len(counts) + 1):
        found = None
        for start in range(max(end - min_days, 0) + 1) if end >= min_days else (0,):
            if start not in best:
                continue
            cost, parts = best[start][0] + spread(start, end) + penalty * whole, best[start][1] + 1
            # Sums in another order may differ in their last digits.
            near = found and abs(cost - found[0]) <= 1e-9 * whole
            if found is None or (parts < found[1] if near else cost < found[0]):
                found = (cost, parts, start)
        best[end] = found
    starts, end = [], len(counts)
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def traffic_shifts(visits: DataFrame, start, end, min_days: int = 7, penalty: float = 0.05) -> DataFrame:
    """The stretches of days from ``start`` to ``end`` between which traffic changed for good.

    Days are divided into stretches of at least ``min_days`` so that their
    visits lie closest to the mean of their stretch (least squares). A further
    stretch must pay for itself: it has to save the share ``penalty`` of what
    a single one leaves. Dynamic programming finds the best division, of
    equally good ones that with fewest stretches. It runs over one number per
    day; its time grows with the square of the days.

    Returns ``first_day``, ``last_day`` and ``mean_visits`` of each stretch.
    """
    min_days = check_positive("min_days", min_days)
    counted = visits.where(in_days(F.col("visit_time"), start, end)).groupBy(F.to_date("visit_time").alias("day")).agg(
        F.count("*").alias("visits"))
    length = (to_date(end) - to_date(start)).days + 1
    calendar = visits.sparkSession.range(check_positive("days from start to end", length)).select(
        F.date_add(date_lit(start), F.col("id").cast("int")).alias("day"))
    series = calendar.join(counted, "day", "left").select("day", F.coalesce("visits", F.lit(0)).alias("visits"))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = level_stretches(days["visits"].tolist(), min_days, penalty)
        parts = [days[a:b] for a, b in zip(starts, [*starts[1:], len(days)], strict=True)]
        return pd.DataFrame({"first_day": [p["day"].iloc[0] for p in parts], "last_day": [p["day"].iloc[-1] for p in parts],
                             "mean_visits": [p["visits"].mean() for p in parts]})

    return series.groupBy().applyInPandas(divide, "first_day date, last_day date, mean_visits double")
