"""Storage rules of the three tables, and jobs that change stored rows.

* constraint checks (NOT NULL, lengths, status values) as one projection;
* visit-log defaults for raw hits;
* merging blocked days keeping one row per date;
* folding the status change log into the booking table;
* a health report of every expected column.

Every per-key step is an aggregate (which combines map-side before the
shuffle) rather than a per-key window, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.text import binary, ci_key, digits, keyed_digest
from slotwise.functions.time import whole_seconds
from slotwise.operators.ordering import with_neighbour

# ---------------------------------------------------------------- constraints


def _first(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, code in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def appointment_violation(df: DataFrame | None = None) -> Column:
    """First storage constraint an appointments row breaks, in column order."""
    limits = dict(schemas.APPOINTMENT_CHAR_LIMITS)
    checks = []
    for name in ("id", "client_name", "client_phone", "car_brand", "car_model", "service",
                 "appointment_date", "additional_info", "status"):
        col = F.col(name)
        if name in schemas.APPOINTMENT_NOT_NULL:
            checks.append((col.isNull(), f"null:{name}"))
        if name in limits:
            checks.append((F.char_length(col) > limits[name], f"too_long:{name}"))
        if name == "additional_info":
            checks.append((F.octet_length(col) > schemas.APPOINTMENT_NOTE_BYTES, f"too_long:{name}"))
        if name == "status":
            checks.append((col.isNotNull() & ~col.isin(*schemas.STATUSES), "bad_status"))
    return _first(*checks)


def visit_violation() -> Column:
    """First storage constraint a site_visits row breaks."""
    return _first(
        (F.col("id").isNull(), "null:id"),
        (F.char_length("ip_address") > schemas.VISIT_IP_CHARS, "too_long:ip_address"),
        (F.octet_length("user_agent") > schemas.VISIT_AGENT_BYTES, "too_long:user_agent"),
        (F.char_length("page_visited") > schemas.VISIT_PAGE_CHARS, "too_long:page_visited"))


def fill_appointment_defaults(df: DataFrame, received_at: str | None = None) -> DataFrame:
    """Add absent appointments columns with their defaults (status 'pending',
    audit times from ``received_at`` cut to whole seconds)."""
    out = df
    if "status" not in out.columns:
        out = out.withColumn("status", F.lit("pending"))
    for name in ("created_at", "updated_at"):
        if name not in out.columns:
            src = whole_seconds(F.col(received_at)) if received_at else F.lit(None).cast("timestamp_ntz")
            out = out.withColumn(name, src)
    for f in schemas.APPOINTMENTS.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out


def appointment_constraint_check(appointments: DataFrame) -> DataFrame:
    """(id, violation) per row; NULL violation means the row can be stored."""
    filled = fill_appointment_defaults(appointments)
    return filled.select("id", appointment_violation().alias("violation"))


def visit_constraint_check(visits: DataFrame) -> DataFrame:
    return visits.select("id", visit_violation().alias("violation"))


# ---------------------------------------------------------------- visit log


def fill_visit_defaults(hits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw hits as visit-log fields: missing address 'unknown', agent
    'Unknown', referer 'Direct' ('' stays ''), times cut to whole seconds.
    Columns named in ``keep`` (such as ``received_at``) are carried along."""
    t = whole_seconds(F.col("received_at"))
    return hits.select(
        "hit_id",
        F.coalesce("remote_addr", F.lit("unknown")).alias("ip_address"),
        F.coalesce("user_agent", F.lit("Unknown")).alias("user_agent"),
        F.coalesce("referer", F.lit("Direct")).alias("page_visited"),
        t.alias("visit_time"), t.alias("created_at"), *keep)


# ---------------------------------------------------------------- blocked days


def merge_blocked_dates(existing: DataFrame, additions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged, refused): one row per date; an existing row wins, then the
    lowest new id.  Refused rows carry ``refusal``: null_date, date_exists
    or duplicate_date.

    The winner per date is a ``min_by`` aggregate, so repeated dates
    combine map-side.
    """
    cols = ["id", "date", "reason", "created_at"]
    tagged = (existing.select(*cols, F.lit(0).alias("_src"))
              .unionByName(additions.where(F.col("date").isNotNull()).select(*cols, F.lit(1).alias("_src"))))
    win = (tagged.groupBy("date")
           .agg(F.min_by(F.struct(*cols), F.struct("_src", "id")).alias("w"),
                F.min("_src").alias("_existing_src"))
           .select("w.*", "_existing_src"))
    merged = win.select(*cols)
    refused = (additions.alias("a")
               .join(win.select(F.col("date").alias("_d"), F.col("id").alias("_wid"), "_existing_src"),
                     F.col("a.date") == F.col("_d"), "left")
               .where(F.col("a.date").isNull() | (F.col("_wid") != F.col("a.id")))
               .select("a.id", "a.date", "a.reason", "a.created_at",
                       F.when(F.col("a.date").isNull(), F.lit("null_date"))
                       .when(F.col("_existing_src") == 0, F.lit("date_exists"))
                       .otherwise(F.lit("duplicate_date")).alias("refusal")))
    return merged, refused


# ---------------------------------------------------------------- status changes


def _normalized_status(col: Column) -> Column:
    """Lower-cased status with trailing spaces removed; NULL stays NULL."""
    return F.lower(F.rtrim(col))


def status_change_validity(changes: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each distinct change with ``problem``: unknown_id, bad_status or NULL (valid)."""
    # Appointment ids are unique: a left join marks known ids without a
    # distinct, and carries the stored status (``_s0``) along.
    ids = appointments.select(F.col("id").alias("_known"), F.col("status").alias("_s0"),
                              F.col("created_at").alias("_created"))
    norm = _normalized_status(F.col("status"))
    return (changes.dropDuplicates(["change_id"])
            .join(ids, F.col("id") == F.col("_known"), "left")
            .select("change_id", "id", "status", "changed_at",
                    F.when(F.col("_known").isNull(), F.lit("unknown_id"))
                    .when(F.col("status").isNotNull() & ~norm.isin(*schemas.STATUSES), F.lit("bad_status"))
                    .alias("problem"),
                    norm.alias("new_status"), "_s0", "_created"))


def apply_status_changes(appointments: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(table, ignored): appointments after folding in all valid changes.

    A change counts once per change_id and is valid when its id exists and
    its status is NULL or one of the four statuses ignoring case and
    trailing spaces.  Valid changes apply in (changed_at, change_id) order;
    the last sets the status.  ``updated_at`` becomes the changed_at (whole
    seconds) of the last change that really altered the status, seeded
    with the stored status.

    Without a per-id window: with k = (changed_at, change_id), the final
    status is ``max_by(status, k)``; the last altering change is the
    first change after the last change whose status differs from the
    final one (or the first change at all when only the stored status
    differs).  That last differing key is the second-largest of the
    per-(id, status) maxima, found with a bounded aggregate (at most five
    statuses per id); one more pass picks the first final-status change
    after it.  All steps are aggregates or equi-joins on id.
    """
    checked = status_change_validity(changes, appointments)
    ignored = checked.where(F.col("problem").isNotNull()).select(
        "change_id", "id", "status", "changed_at", "problem")
    valid = (checked.where(F.col("problem").isNull())
             .select("id", F.col("new_status").alias("s"), "changed_at", "change_id", "_s0",
                     F.struct("changed_at", "change_id").alias("k")))
    per_status = valid.groupBy("id", "s").agg(F.max("k").alias("mk"), F.any_value("_s0").alias("_s0"))
    per_id = (per_status.groupBy("id")
              .agg(F.max_by("s", "mk").alias("final"), F.any_value("_s0").alias("_s0"),
                   F.sort_array(F.collect_list("mk"), asc=False).alias("_mks"))
              .select("id", "final", "_s0",
                      F.when(F.size("_mks") > 1, F.element_at("_mks", 2)).alias("diff_k")))
    # The altering change: first change with k > diff_k (its status is the
    # final one).  Without a differing change, the first change overall if
    # the stored status differs from the final one, else none.  One
    # aggregate after one join gives both the final status and that change.
    alters = F.when(F.col("diff_k").isNotNull(), F.col("k") > F.col("diff_k")) \
        .otherwise(~F.col("_s0").eqNullSafe(F.col("final")))
    result = (valid.drop("_s0").join(per_id.select("id", "diff_k", "final", "_s0"), "id")
              .groupBy(F.col("id").alias("_cid"))
              .agg(F.any_value("final").alias("_final"),
                   F.min(F.when(alters, F.col("k"))).alias("alter_k"))
              .select("_cid", "_final", whole_seconds(F.col("alter_k.changed_at")).alias("_updated")))
    table = (appointments.join(result, F.col("id") == F.col("_cid"), "left")
             .select(*[
                 (F.when(F.col("_cid").isNotNull(), F.col("_final")).otherwise(F.col("status")).alias("status")
                  if f.name == "status" else
                  F.coalesce(F.col("_updated"), F.col("updated_at")).alias("updated_at")
                  if f.name == "updated_at" else F.col(f.name))
                 for f in schemas.APPOINTMENTS.fields]))
    return table, ignored


def status_timeline(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, status, valid_from, valid_to): each booking's statuses from its creation on.

    Valid changes apply as in ``apply_status_changes``.  Of several changes at
    one instant the last counts; those before the creation only set the first
    status.  The last period has no end.
    """
    created = appointments.select("id", F.col("created_at").alias("at"), "status",
                                  F.struct(F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                                           F.lit(None).cast("bigint").alias("change_id")).alias("_k"))
    changed = (status_change_validity(changes, appointments).where(F.col("problem").isNull())
               .select("id", F.greatest("changed_at", "_created").alias("at"), F.col("new_status").alias("status"),
                       F.struct("changed_at", "change_id").alias("_k")))
    moments = created.unionByName(changed).groupBy("id", "at").agg(F.max_by("status", "_k").alias("status"))
    before = with_neighbour(moments, "id", "at", ["status"], "_before")
    starts = before.where(F.col("_before").isNull()
                          | ~F.col("_before.status").eqNullSafe(F.col("status"))).drop("_before")
    return with_neighbour(starts, "id", "at", ["at"], "_next", after=True).select(
        "id", "status", F.col("at").alias("valid_from"), F.col("_next.at").alias("valid_to"))


# ---------------------------------------------------------------- health check

def _column_rules(table: str) -> dict[str, Column]:
    """Violation condition per column (besides repeated keys)."""
    if table == "appointments":
        limits = dict(schemas.APPOINTMENT_CHAR_LIMITS)
        rules = {}
        for f in schemas.APPOINTMENTS.fields:
            c = F.col(f.name)
            cond = F.lit(False)
            if f.name in schemas.APPOINTMENT_NOT_NULL:
                cond = cond | c.isNull()
            if f.name in limits:
                cond = cond | F.coalesce(F.char_length(c) > limits[f.name], F.lit(False))
            if f.name == "additional_info":
                cond = cond | F.coalesce(F.octet_length(c) > schemas.APPOINTMENT_NOTE_BYTES, F.lit(False))
            if f.name == "status":
                cond = cond | F.coalesce(c.isNotNull() & ~c.isin(*schemas.STATUSES), F.lit(False))
            rules[f.name] = cond
        return rules
    if table == "site_visits":
        return {
            "id": F.col("id").isNull(),
            "ip_address": F.coalesce(F.char_length("ip_address") > schemas.VISIT_IP_CHARS, F.lit(False)),
            "user_agent": F.coalesce(F.octet_length("user_agent") > schemas.VISIT_AGENT_BYTES, F.lit(False)),
            "page_visited": F.coalesce(F.char_length("page_visited") > schemas.VISIT_PAGE_CHARS, F.lit(False)),
            "visit_time": F.lit(False), "created_at": F.lit(False),
        }
    return {
        "id": F.col("id").isNull(),
        "date": F.col("date").isNull(),
        "reason": F.coalesce(F.char_length("reason") > schemas.BUSY_REASON_CHARS, F.lit(False)),
        "created_at": F.lit(False),
    }


# Columns whose values must be unique; every row sharing a repeated value counts.
UNIQUE_COLUMNS = {"appointments": ("id",), "site_visits": ("id",), "busy_dates": ("id", "date")}
HEALTH_TABLES = ("appointments", "site_visits", "busy_dates")


def table_health_check(spark, tables: dict[str, DataFrame | None]) -> DataFrame:
    """One row per expected table and column: presence, type, row count,
    NULLs and rows breaking the column's rule.

    Each present table is scanned by one aggregate (plus one grouped count
    per unique column); the single wide row is turned into one row per
    column with ``explode``.  Absent tables or columns give present false
    and NULL counts.
    """
    parts = []
    for name in HEALTH_TABLES:
        fixed = schemas.TABLES[name]
        df = tables.get(name)
        found = {f.name: f.dataType for f in df.schema.fields} if df is not None else {}
        rules = _column_rules(name)
        if df is None:
            rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(False).alias("present"),
                             F.lit(False).alias("type_ok"), F.lit(None).cast("bigint").alias("row_count"),
                             F.lit(None).cast("bigint").alias("nulls"),
                             F.lit(None).cast("bigint").alias("violations")) for f in fixed.fields]
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("r")))
            continue
        # Rules are tested on the fixed type; a value that cannot be read as it is NULL there.
        typed = df.select(*[F.col(f.name).isNull().alias(f"null__{f.name}") for f in fixed.fields if f.name in found],
                          *[(F.col(f.name) if found[f.name] == f.dataType
                             else F.col(f.name).cast("string").try_cast(f.dataType)).alias(f.name)
                            for f in fixed.fields if f.name in found])
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in fixed.fields:
            if f.name in found:
                aggs.append(F.count_if(F.col(f"null__{f.name}")).alias(f"n__{f.name}"))
                aggs.append(F.count_if(rules[f.name]).alias(f"v__{f.name}"))
        wide = typed.agg(*aggs)
        for key in UNIQUE_COLUMNS[name]:
            if key in found:
                dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
                       .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias(f"d__{key}")))
                wide = wide.crossJoin(dup)
        rows = []
        for f in fixed.fields:
            if f.name in found:
                viol = F.col(f"v__{f.name}")
                if f.name in UNIQUE_COLUMNS[name]:
                    viol = viol + F.col(f"d__{f.name}")
                rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(True).alias("present"),
                                     F.lit(found[f.name] == f.dataType).alias("type_ok"),
                                     F.col("_rows").cast("bigint").alias("row_count"),
                                     F.col(f"n__{f.name}").cast("bigint").alias("nulls"),
                                     viol.cast("bigint").alias("violations")))
            else:
                rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(False).alias("present"),
                                     F.lit(False).alias("type_ok"), F.lit(None).cast("bigint").alias("row_count"),
                                     F.lit(None).cast("bigint").alias("nulls"),
                                     F.lit(None).cast("bigint").alias("violations")))
        parts.append(wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "r.column_name", "r.present", "r.type_ok", "r.row_count", "r.nulls",
                      "r.violations")


# ---------------------------------------------------------------- copies for analysts


def pseudonymised_bookings(appointments: DataFrame, secret: str) -> DataFrame:
    """Bookings without name, phone and note; ``customer`` stands for the phone's digits."""
    phone = F.when(F.col("client_phone").rlike("[0-9]"), digits(F.col("client_phone")))
    return appointments.select("id", keyed_digest(phone, secret).alias("customer"), "car_brand", "car_model",
                               "service", "appointment_date", "status", "created_at", "updated_at")


def pseudonymised_visits(visits: DataFrame, secret: str) -> DataFrame:
    """The visit log with a pseudonym for each address; reports count alike over it.

    Addresses that the reports take for one visitor are named after the
    smallest of their spellings.  That table has one row per visitor, so
    adaptive execution can split the visits of a crawler over several tasks.
    'unknown' names nobody and stays as it is.
    """
    address = F.col("ip_address")
    names = (visits.where(address.isNotNull() & (ci_key(address) != ci_key(F.lit("unknown"))))
             .groupBy(ci_key(address).alias("_visitor"))
             .agg(keyed_digest(F.min(F.lower(F.rtrim(binary(address)))), secret).alias("_name")))
    return (visits.join(names, ci_key(address) == F.col("_visitor"), "left")
            .select(*[F.coalesce("_name", c).alias(c) if c == "ip_address" else F.col(c) for c in visits.columns]))
