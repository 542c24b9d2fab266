"""Customers who appear under several phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import ci_key, digits
from slotwise.operators.components import connected_components
from slotwise.sources.sinks import stored

# Phones under one name that are compared with one another; more are looked up.
COMPARED = 64


def _one_spelling(texts: DataFrame, *columns: str) -> DataFrame:
    """``texts`` with ``same``, the least of the rows that compare equal in all ``columns``; rows with a null are left out.

    Comparing without case and accents is slow, so give every text once and
    go on with ``same``, which compares exactly.
    """
    keys = [f"{c}_key" for c in columns]
    keyed = texts.dropna(subset=list(columns)).select("*", *[ci_key(F.col(c)).alias(key) for c, key in zip(columns, keys, strict=True)])
    return keyed.join(keyed.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("same")), keys).drop(*keys)


def _one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one digit was changed, missed or added between two phones, or two neighbours swapped."""
    edits = F.levenshtein(a, b, 2)      # -1 if there are more
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda at: b == F.concat(
        F.substring(a, F.lit(1), at - 1), F.reverse(F.substring(a, at, F.lit(2))), F.substring(a, at + 2, F.length(a))))
    return F.when(edits == 2, (F.length(a) == F.length(b)) & swapped).otherwise(edits >= 0)


def linked_customers(appointments: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Phones that belong to one person, each with the person's smallest phone.

    Two phones (digits only) are linked if bookings under both have the same
    client name and either the same car or phones one slip apart: a digit
    changed, missing or added, or two neighbours swapped. Names and cars
    compare without case, accents and trailing spaces; blank names link
    nobody. Links chain.

    Most names have a few phones, which are compared with one another. Under
    a name with more than ``compared`` phones none is compared with others:
    phones that share all but the digit at one place are each linked with the
    smallest of them; for the other slips a phone looks up the few numbers
    that it could have been. Phones that share name and car are linked with
    the smallest of them, too.
    """
    rows = appointments.where(F.col("client_name").rlike(r"\S")).select(
        digits(F.col("client_phone")).alias("phone"), "client_name", "car_brand", "car_model").where(F.col("phone") != "")
    names = _one_spelling(rows.select("client_name").distinct(), "client_name")
    shared = stored(rows.join(names, "client_name").select(F.col("same.client_name").alias("name"), "phone", "car_brand", "car_model"),
                    "customers")
    named = shared.select("name", "phone").distinct()
    sizes = named.groupBy("name").agg(F.count("*").alias("n"))

    few = named.join(sizes.where(F.col("n").between(2, compared)).select("name"), "name")
    slipped = few.withColumnRenamed("phone", "a").join(few.withColumnRenamed("phone", "b"), "name").where(
        F.col("a") > F.col("b")).where(_one_slip_apart(F.col("a"), F.col("b"))).select("a", "b")

    many = stored(named.join(sizes.where(F.col("n") > compared).select("name"), "name"), "many-phones")
    place = F.explode(F.sequence(F.lit(1), F.length("phone"))).alias("at")

    def cut(at: str, skip: int, inserted: Column | None = None) -> Column:
        head, tail = F.expr(f"left(phone, {at} - 1)"), F.expr(f"substring(phone, {at} + {skip})")
        return F.concat(head, *([inserted] if inserted is not None else []), tail)

    def with_smallest(groups: DataFrame, *key: str) -> DataFrame:
        smallest = groups.groupBy(*key).agg(F.min("phone").alias("b"), F.max("phone").alias("largest")).where("b < largest")
        return groups.join(smallest, list(key)).select(F.col("phone").alias("a"), "b")

    places = many.select("name", "phone", place)
    cars = _one_spelling(shared.select("car_brand", "car_model").distinct(), "car_brand", "car_model")
    same_car = with_smallest(shared.join(cars, ["car_brand", "car_model"]).select("name", "phone", F.col("same").alias("car")), "name", "car")
    shorter = places.withColumn("other", cut("at", 1))
    changed = with_smallest(shorter, "name", "at", "other")
    swapped = places.where(F.col("at") < F.length("phone")).withColumn(
        "other", cut("at", 2, F.reverse(F.substring("phone", F.col("at"), F.lit(2)))))
    known = many.withColumnRenamed("phone", "other")
    looked_up = shorter.select("name", "phone", "other").union(swapped.select("name", "phone", "other")).join(
        known, ["name", "other"]).select(F.col("phone").alias("a"), F.col("other").alias("b"))
    links = same_car.union(slipped).union(changed).union(looked_up).where("a <> b and a <> '' and b <> ''")
    return connected_components(links).select(F.col("node").alias("phone"), F.col("component").alias("person"))
