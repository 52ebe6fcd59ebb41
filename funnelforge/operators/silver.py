"""Bronze and silver operators over visitor records.

Bronze keeps every raw row and column and adds a load stamp.  Silver types
and enriches every bronze row in one narrow projection: no row is removed
and no shuffle is needed, so it scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelforge.functions.exprs import days_between, parse_date, parse_flag, utc_day
from funnelforge.spec import DEFAULT_FUNNEL, FUNNEL_RECORD_COLUMNS, FunnelSpec


def ingest_bronze(raw: DataFrame, ingested_at: str) -> DataFrame:
    """Every raw row and column unchanged, plus ``_ingested_at`` = the run's load stamp."""
    return raw.withColumn("_ingested_at", F.lit(ingested_at))


def funnel_stage(spec: FunnelSpec = DEFAULT_FUNNEL) -> Column:
    """Deepest step whose flag is true, tested from the last step back; NULL flags act as false."""
    expr: Column | None = None
    for step in reversed(spec.steps[1:]):
        cond = F.coalesce(F.col(step.flag), F.lit(False))
        expr = F.when(cond, F.lit(step.stage)) if expr is None else expr.when(cond, F.lit(step.stage))
    return expr.otherwise(F.lit(spec.first.stage)) if expr is not None else F.lit(spec.first.stage)


def dropped_at(spec: FunnelSpec = DEFAULT_FUNNEL) -> Column:
    """First transition not made after the deepest true flag; NULL when the last step was reached."""
    last = F.coalesce(F.col(spec.last.flag), F.lit(False))
    expr = F.when(last, F.lit(None).cast("string"))
    # Step i (1-based) reached means transition i was not made.
    for i in range(len(spec.steps) - 2, 0, -1):
        cond = F.coalesce(F.col(spec.steps[i].flag), F.lit(False))
        expr = expr.when(cond, F.lit(spec.transitions[i].name))
    return expr.otherwise(F.lit(spec.transitions[0].name))


def typed_record_columns(spec: FunnelSpec = DEFAULT_FUNNEL) -> list[Column]:
    """Dates and flags of a raw record parsed from text."""
    cols = [parse_date(s.date).alias(s.date) for s in spec.steps]
    cols += [parse_flag(s.flag).alias(s.flag) for s in spec.steps]
    return cols


def step_gaps(spec: FunnelSpec = DEFAULT_FUNNEL) -> list[Column]:
    """Days between consecutive step dates; NULL if either date is NULL; flags ignored."""
    return [
        days_between(spec.steps[i + 1].date, spec.steps[i].date).alias(t.gap)
        for i, t in enumerate(spec.transitions)
    ]


SILVER_ID_COLUMNS = ("event_id", "visitor_id", "partner_id", "channel", "country", "device")


def silver_funnel(bronze: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed, enriched visitor rows: one per bronze row, repeats kept.

    Two narrow projections; Catalyst collapses them into one and keeps it in
    a single whole-stage code-generated span.  ``extra`` columns are passed
    through after the silver columns.
    """
    stamp = F.col("_ingested_at") if "_ingested_at" in bronze.columns else F.lit(None).cast("string")
    typed = bronze.select(
        *SILVER_ID_COLUMNS, *typed_record_columns(spec), stamp.alias("_ingested_at"), *extra
    )
    return typed.select(
        *SILVER_ID_COLUMNS,
        *[s.date for s in spec.steps],
        *[s.flag for s in spec.steps],
        *step_gaps(spec),
        funnel_stage(spec).alias("funnel_stage"),
        dropped_at(spec).alias("dropped_at"),
        "_ingested_at",
        *extra,
    )


def integrity_violations(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Rows that reached the second tracked step without the first (signed_up false, started_trial true)."""
    first, second = spec.steps[1], spec.steps[2]
    return silver.where((F.col(first.flag) == F.lit(False)) & (F.col(second.flag) == F.lit(True)))


def integrity_count(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> int:
    """Number of integrity violations; reported by a build, never raised."""
    first, second = spec.steps[1], spec.steps[2]
    cond = (F.col(first.flag) == F.lit(False)) & (F.col(second.flag) == F.lit(True))
    return int(silver.agg(F.count_if(cond)).first()[0])


def integrity_violation_rows(silver: DataFrame) -> DataFrame:
    """The violating rows with their identity and the two dates that show the problem."""
    return integrity_violations(silver).select(
        "event_id", "visitor_id", "partner_id", "landing_date", "trial_date"
    )


def record_number(event_id: str | Column = "event_id") -> Column:
    """Numeric part of a record id such as EVT0001234; NULL for an id that ends in no number."""
    c = F.col(event_id) if isinstance(event_id, str) else event_id
    return F.regexp_extract(c, r"(\d+)$", 1).try_cast("decimal(38,0)")


def latest_record_per_visitor(raw: DataFrame) -> DataFrame:
    """Per visitor: the record with the highest record number, and the visitor's row count.

    A grouped maximum over a struct led by the record number aggregates
    partially on the map side, so a visitor with very many records never
    concentrates raw rows in one task.
    """
    rec = F.struct(*[F.col(c) for c in FUNNEL_RECORD_COLUMNS])
    order = F.struct(record_number("event_id").alias("n"), F.col("event_id"), rec.alias("r"))
    return raw.groupBy("visitor_id").agg(
        F.max(order).alias("kept"), F.count(F.lit(1)).cast("bigint").alias("n_records")
    ).select(
        *[F.col(f"kept.r.{c}").alias(c) for c in FUNNEL_RECORD_COLUMNS],
        "n_records",
    )


def funnel_visitor_dedup(raw: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """One row per visitor: the most recently issued record's id, stage and exit, and the record count."""
    kept = kept_silver_per_visitor(raw, spec)
    return kept.select("visitor_id", "event_id", "n_records", "funnel_stage", "dropped_at")


def kept_silver_per_visitor(raw: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """The full silver row of each visitor's kept record, plus ``n_records``."""
    return silver_funnel(latest_record_per_visitor(raw), spec, extra=("n_records",))


# ---------------------------------------------------------------------------
# Versioned records: upsert and history
# ---------------------------------------------------------------------------


def _version_order(ts: str | Column) -> Column:
    """Ordering of record versions: newer first by time, then by the 17 text values.

    Struct comparison orders NULL lowest, field by field in file order.
    """
    tsc = F.col(ts) if isinstance(ts, str) else ts
    return F.struct(
        F.coalesce(F.unix_micros(tsc), F.lit(-(2**62))).alias("t"),
        *[F.col(c) for c in FUNNEL_RECORD_COLUMNS],
    )


def upsert_latest(current: DataFrame, updates: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Newest version of every visitor after merging later extracts.

    ``current`` rows (no ``extracted_at``) are older than any update.  One
    grouped ``max`` over a struct picks the winner per visitor: the result is
    independent of arrival order and of repeats, so reapplying updates
    changes nothing.
    """
    stamp = F.col("extracted_at") if "extracted_at" in current.columns else F.lit(None).cast("timestamp")
    versions = current.select(*FUNNEL_RECORD_COLUMNS, stamp.alias("extracted_at")).unionByName(
        updates.select(*FUNNEL_RECORD_COLUMNS, "extracted_at")
    )
    best = versions.groupBy("visitor_id").agg(
        F.max(F.struct(_version_order("extracted_at").alias("o"), F.col("extracted_at"))).alias("w")
    )
    latest = best.select(
        *[F.col(f"w.o.{c}").alias(c) for c in FUNNEL_RECORD_COLUMNS], F.col("w.extracted_at").alias("extracted_at")
    )
    return latest


def silver_upsert(current: DataFrame, updates: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Typed silver rows, one per visitor, newest version of each record."""
    return current_columns(silver_funnel(upsert_latest(current, updates, spec), spec, extra=("extracted_at",)), spec)


def current_columns(silver: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """The columns that describe a visitor's current state."""
    return silver.select(
        "visitor_id",
        "event_id",
        "partner_id",
        "channel",
        "country",
        "device",
        *[s.date for s in spec.steps],
        *[s.flag for s in spec.steps[1:]],
        "funnel_stage",
        "dropped_at",
        "extracted_at",
    )


# Sorts before the time of any extract: records of the first load carry no extract time.
_BEFORE_ALL = -(2**62)


def _version(extracted_at: Column, record: Column) -> Column:
    """A record version that compares by extract time, then by its text values."""
    time = F.coalesce(F.unix_micros(extracted_at), F.lit(_BEFORE_ALL))
    return F.struct(time.alias("t"), record.alias("record"), extracted_at.alias("extracted_at"))


def _newest_versions(records: DataFrame) -> DataFrame:
    """(visitor_id, version): each visitor's newest version among text records with ``extracted_at``."""
    record = F.struct(*FUNNEL_RECORD_COLUMNS)
    return records.groupBy("visitor_id").agg(F.max(_version(F.col("extracted_at"), record)).alias("version"))


def _silver_of_versions(versions: DataFrame, spec: FunnelSpec) -> DataFrame:
    texts = versions.select("version.record.*", "version.extracted_at", F.col("version.record").alias("source_record"))
    return silver_funnel(texts, spec, extra=("extracted_at", "source_record"))


def visitor_silver(raw: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """One silver row per visitor of a first load.

    ``source_record`` keeps the record's text, which decides between versions
    of the same extract time when later extracts are merged.
    """
    return _silver_of_versions(_newest_versions(raw.withColumn("extracted_at", F.lit(None).cast("timestamp"))), spec)


def latest_extracts(updates: DataFrame) -> DataFrame:
    """The text record and extract time of each visitor's newest version among ``updates``."""
    return _newest_versions(updates).select("version.record.*", "version.extracted_at")


def merge_extracts(silver: DataFrame, updates: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Stored :func:`visitor_silver` rows with later extracts merged in by visitor.

    The newest version wins, so order and repeats of the extracts do not
    matter.  Stored rows meet at most one row per visitor; when the extracts
    are small, Spark broadcasts them at run time and silver is not shuffled.
    """
    newest = _newest_versions(updates).withColumnRenamed("version", "update")
    stored = silver.select("visitor_id", _version(F.col("extracted_at"), F.col("source_record")).alias("version"))
    known = stored.join(newest, "visitor_id", "left").select(F.greatest("version", "update").alias("version"))
    added = newest.join(silver.select("visitor_id"), "visitor_id", "left_anti").select(F.col("update").alias("version"))
    return _silver_of_versions(known.unionByName(added), spec)


def visitor_history(updates: DataFrame, spec: FunnelSpec = DEFAULT_FUNNEL) -> DataFrame:
    """Validity-dated history (type 2) of every visitor's extracted versions.

    Per (visitor, extracted_at) the greatest version by text values survives
    (a partial aggregation, so repeats never meet); ``valid_to`` is the
    visitor's next later extract.  The next extract is found in two levels
    so that a visitor with a huge number of extracts is not sorted in one
    task: a window within each (visitor, extract day) gives the next extract
    of the same day, and a window over one row per (visitor, day), bounded
    by the calendar, gives the first extract of the visitor's next day for
    each day's last version.
    """
    rec = F.struct(*[F.col(c) for c in FUNNEL_RECORD_COLUMNS])
    versions = (
        updates.groupBy("visitor_id", "extracted_at")
        .agg(F.max(rec).alias("r"))
        .withColumn("_day", utc_day("extracted_at"))
    )
    same_day = Window.partitionBy("visitor_id", "_day").orderBy("extracted_at")
    within = versions.withColumn("_next_same_day", F.lead("extracted_at").over(same_day))
    days = versions.groupBy("visitor_id", "_day").agg(F.min("extracted_at").alias("_first"))
    following = days.select(
        "visitor_id",
        "_day",
        F.lead("_first").over(Window.partitionBy("visitor_id").orderBy("_day")).alias("_next_day_first"),
    )
    linked = within.join(following, ["visitor_id", "_day"])
    valid_to = F.coalesce("_next_same_day", "_next_day_first")
    flags = linked.select(
        "visitor_id",
        F.col("extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("r.event_id").alias("event_id"),
        *[parse_flag(F.col(f"r.{s.flag}")).alias(s.flag) for s in spec.steps],
    )
    return flags.select(
        "visitor_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "event_id",
        funnel_stage(spec).alias("funnel_stage"),
    )
