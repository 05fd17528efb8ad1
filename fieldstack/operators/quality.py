"""Quality-control checks over stored form tables.

Each check returns its own findings frame with the contract columns
``submission_uuid, client_schema, form_id, flag_type, severity`` plus check-specific
evidence. Checks take a list of ``(FormSpec, DataFrame)``; a form lacking the columns
a check needs contributes nothing. Statistics (percentiles, means, spreads) are
computed per form with grouped aggregates that combine map-side, then joined back,
so every form is checked in one plan and no window spans a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.functions import haversine_m, quote, to_number
from fieldstack.functions.resolve import present
from fieldstack.operators.common import bounded_broadcast, union_all

#: Candidate enumerator key columns, in priority order (exact names).
ENUMERATOR_KEYS = ("enumerator_id", "enumeratorid", "deviceid", "username")
#: Candidate respondent id columns for the sample-frame location check (exact names).
RESPONDENT_ID_KEYS = ("respondent_id", "respondent_uuid", "household_id", "hh_id", "case_id")
#: Numeric answers screened for statistical outliers.
OUTLIER_FIELDS = ("income", "amount_spent", "household_size", "age")

#: Submissions of one phone and day that a task pairs with the rest.
PAIR_ROWS = 1_000
#: Accuracy of percentile sketches: ranks are at most this part of the rows off.
SKETCH = 10_000

SEVERITY = {
    "duplicate_phone": "critical",
    "speed_violation": "high",
    "gps_out_of_region": "high",
    "gps_wrong_field_location": "critical",
    "gps_enumerator_clustering": "critical",
    "statistical_outlier": "medium",
    "surveycto_rejected": "high",
}

FINDING_COLUMNS = ("submission_uuid", "client_schema", "form_id", "flag_type", "severity", "field", "detail")


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _first_exact(df: DataFrame, candidates) -> str | None:
    hits = present(df.columns, candidates, case_insensitive=False)
    return hits[0] if hits else None


def _tagged(forms, cols: dict[str, Column], need: tuple[str, ...] = ()) -> DataFrame | None:
    """Union of narrow per-form projections for forms having all ``need`` columns."""
    parts = []
    for spec, df in forms:
        if not _has(df, *need):
            continue
        sel = [F.lit(spec.form_id).alias("form_id"), F.lit(spec.client_schema).alias("client_schema"),
               F.col("submission_uuid")]
        sel += [(expr if isinstance(expr, Column) else expr(df)).alias(name) for name, expr in cols.items()]
        parts.append(df.select(*sel))
    return union_all(parts)


def _label(df: DataFrame, flag_type: str) -> DataFrame:
    return (df.withColumn("flag_type", F.lit(flag_type))
              .withColumn("severity", F.lit(SEVERITY[flag_type])))


def submission_day(c: Column) -> Column:
    """Calendar day of 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' text; other text gives NULL."""
    t = F.trim(c)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
    return F.when(ok, F.to_date(t.try_cast("timestamp")))


# --------------------------------------------------------------------------- checks

def duplicate_phones(forms) -> DataFrame | None:
    """Every ordered pair of different submissions of a form sharing a phone on one day.

    Singletons are removed by a grouped count first (combined map-side), so only
    repeated (phone, day) keys reach the self-join. The rows of a hot key are dealt to
    parts of about PAIR_ROWS rows, each of which meets all rows of the key.
    """
    base = _tagged(forms, {"phone": F.col("respondent_phone"),
                           "submission_date": lambda d: submission_day(F.col("submission_date"))},
                   need=("respondent_phone", "submission_date"))
    if base is None:
        return None
    base = base.where(F.col("phone").isNotNull() & (F.trim("phone") != "") & F.col("submission_date").isNotNull())
    keys = ["form_id", "client_schema", "phone", "submission_date"]
    repeated = base.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(
        *keys, F.ceil(F.col("n") / PAIR_ROWS).alias("parts"))
    cand = base.join(repeated, keys)
    a = cand.withColumn("part", F.pmod(F.xxhash64("submission_uuid"), F.col("parts")))
    b = cand.select(*keys, F.col("submission_uuid").alias("matched_uuid"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, [*keys, "part"]).where(F.col("submission_uuid") != F.col("matched_uuid"))
    return _label(pairs, "duplicate_phone").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity",
        "matched_uuid", "phone", "submission_date")


def exact_percentile(rows: DataFrame, groups: list[str], value: str, p: float, name: str) -> DataFrame:
    """The interpolated ``p`` percentile of ``value`` per group, as ``percentile`` gives it.

    A sketch of bounded size first finds limits that hold the wanted rank for certain; only the
    few values between them are then put in order. ``groups`` are few, such as forms.
    """
    rows = rows.where(F.col(value).isNotNull())
    room = 10 / SKETCH
    ends = rows.groupBy(*groups).agg(
        F.count("*").alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.percentile_approx(value, [max(0.0, p - room), min(1.0, p + room)], SKETCH).alias("_ends"))
    low = F.col("_ends")[0] if p > room else F.col("_min")
    high = F.col("_ends")[1] if p < 1 - room else F.col("_max")
    ends = ends.select(*groups, "_n", low.alias("_low"), high.alias("_high"))
    # One row for each value between the limits, and one for all values on either side, which
    # stands for the nearest of them: an interpolated rank may need that one.
    side = F.when(F.col(value) < F.col("_low"), -1).when(F.col(value) > F.col("_high"), 1).otherwise(0)
    counts = (rows.join(F.broadcast(ends), groups)
              .groupBy(*groups, "_n", side.alias("_side"), F.when(side == 0, F.col(value)).alias("_between"))
              .agg(F.count("*").alias("_rows"), F.min(value).alias("_least"), F.max(value).alias("_most"))
              .withColumn("_value", F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least"))))
    order = Window.partitionBy(*groups).orderBy("_value")
    ranked = counts.withColumn("_until", F.sum("_rows").over(order))
    place = (F.col("_n") - 1) * p

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_until") > rank, F.col("_value")))
    found = ranked.groupBy(*groups, "_n").agg(at_rank(F.floor(place)).alias("_a"), at_rank(F.ceil(place)).alias("_b"))
    between = (F.ceil(place) - place) * F.col("_a") + (place - F.floor(place)) * F.col("_b")
    return found.select(*groups, F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between).alias(name))


def speeders(forms, p: float = 0.10) -> DataFrame | None:
    """Interviews strictly faster than the form's interpolated ``p`` percentile."""
    base = _tagged(forms, {"duration_seconds": lambda d: to_number(F.col("duration_seconds"))},
                   need=("duration_seconds",))
    if base is None:
        return None
    thresholds = exact_percentile(base, ["form_id", "client_schema"], "duration_seconds", p, "p10_threshold")
    flagged = (base.join(F.broadcast(thresholds), ["form_id", "client_schema"])
               .where(F.col("duration_seconds") < F.col("p10_threshold")))
    return _label(flagged, "speed_violation").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity",
        "duration_seconds", "p10_threshold")


def out_of_region(forms, boxes: DataFrame) -> DataFrame | None:
    """Located submissions outside the box of the region they declare (edges inside)."""
    base = _tagged(forms, {"region": F.col("region"),
                           "latitude": lambda d: to_number(F.col("latitude")),
                           "longitude": lambda d: to_number(F.col("longitude"))},
                   need=("latitude", "longitude", "region"))
    if base is None:
        return None
    b = boxes.select("region", *[F.col(c).cast("double").alias(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")])
    located = base.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    j = located.join(bounded_broadcast(b), "region")
    outside = ~(F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
                & F.col("longitude").between(F.col("min_lon"), F.col("max_lon")))
    return _label(j.where(outside), "gps_out_of_region").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity",
        "region", "latitude", "longitude", "min_lat", "max_lat", "min_lon", "max_lon")


def wrong_location(forms, frame: DataFrame) -> DataFrame | None:
    """Submissions farther from the respondent's expected point than their tolerance."""
    parts = []
    for spec, df in forms:
        if not _has(df, "latitude", "longitude"):
            continue
        rid = _first_exact(df, RESPONDENT_ID_KEYS)
        if rid is None:
            continue
        parts.append(df.select(
            F.lit(spec.form_id).alias("form_id"), F.lit(spec.client_schema).alias("client_schema"),
            "submission_uuid", F.col(quote(rid)).cast("string").alias("respondent_id"),
            to_number(F.col("latitude")).alias("latitude"), to_number(F.col("longitude")).alias("longitude")))
    base = union_all(parts)
    if base is None:
        return None
    keys = ["respondent_id", "form_id", "client_schema"]
    # Rows repeating a sample-frame key are copies: keep one per key.
    expected = frame.select(*keys, "location_name",
                            F.col("expected_lat").cast("double").alias("expected_lat"),
                            F.col("expected_lon").cast("double").alias("expected_lon"),
                            "tolerance_metres").dropDuplicates(keys)
    located = base.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                         & F.col("respondent_id").isNotNull())
    j = located.join(expected, keys)
    dist = F.round(haversine_m(F.col("latitude"), F.col("longitude"), F.col("expected_lat"), F.col("expected_lon")), 1)
    j = j.withColumn("distance_metres", dist).where(F.col("distance_metres") > F.col("tolerance_metres"))
    return _label(j, "gps_wrong_field_location").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity", "respondent_id",
        "distance_metres", "tolerance_metres", "latitude", "longitude", "expected_lat", "expected_lon",
        "location_name")


def clustered_enumerators(forms, min_n: int = 5, radius_m: float = 50.0) -> DataFrame | None:
    """All submissions of enumerators whose located interviews sit within ``radius_m``.

    Spreads are grouped aggregates per (form, enumerator), combined map-side, so an
    enumerator holding a large share of rows is summed in parallel; the small
    per-enumerator verdict table is joined back to that enumerator's rows.
    """
    parts = []
    for spec, df in forms:
        if not _has(df, "latitude", "longitude"):
            continue
        ek = _first_exact(df, ENUMERATOR_KEYS)
        if ek is None:
            continue
        parts.append(df.select(
            F.lit(spec.form_id).alias("form_id"), F.lit(spec.client_schema).alias("client_schema"),
            "submission_uuid", F.col(quote(ek)).cast("string").alias("enumerator_id"),
            to_number(F.col("latitude")).alias("lat"), to_number(F.col("longitude")).alias("lon")))
    base = union_all(parts)
    if base is None:
        return None
    base = base.where(F.col("enumerator_id").isNotNull())
    located = base.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    keys = ["form_id", "client_schema", "enumerator_id"]
    stats = (located.groupBy(*keys)
             .agg(F.count("*").alias("submission_count"), F.stddev_samp("lat").alias("sd_lat"),
                  F.stddev_samp("lon").alias("sd_lon"), F.avg("lat").alias("centre_lat"),
                  F.avg("lon").alias("centre_lon"))
             .withColumn("spread_lat_m", F.col("sd_lat") * 111320)
             .withColumn("spread_lon_m", F.col("sd_lon") * 111320 * F.cos(F.radians("centre_lat")))
             .where((F.col("submission_count") >= min_n) & (F.col("spread_lat_m") < radius_m)
                    & (F.col("spread_lon_m") < radius_m)))
    j = base.join(stats, keys)
    return _label(j, "gps_enumerator_clustering").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity", "enumerator_id",
        "submission_count", F.round("spread_lat_m", 1).alias("spread_lat_m"),
        F.round("spread_lon_m", 1).alias("spread_lon_m"),
        F.round("centre_lat", 6).alias("centre_lat"), F.round("centre_lon", 6).alias("centre_lon"),
        F.lit(float(radius_m)).alias("threshold_m"))


def outliers(forms, fields=OUTLIER_FIELDS, z: float = 3.0) -> DataFrame | None:
    """Answers more than ``z`` sample standard deviations from their form's mean.

    All fields of all forms are unpivoted into one long frame so a single grouped
    aggregate computes every (form, field) mean and spread in one pass.
    """
    parts = []
    for spec, df in forms:
        have = [f for f in fields if f in df.columns]
        if not have:
            continue
        stack = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), to_number(F.col(quote(f))).alias("value"))
                                    for f in have]))
        parts.append(df.select(F.lit(spec.form_id).alias("form_id"),
                               F.lit(spec.client_schema).alias("client_schema"),
                               "submission_uuid", stack.alias("kv")).select(
            "form_id", "client_schema", "submission_uuid", "kv.field", "kv.value"))
    long = union_all(parts)
    if long is None:
        return None
    long = long.where(F.col("value").isNotNull())
    keys = ["form_id", "client_schema", "field"]
    stats = long.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    stats = stats.where(F.col("sd").isNotNull() & (F.col("sd") > 0) & ~F.isnan("sd"))
    j = long.join(F.broadcast(stats), keys).withColumn("z", (F.col("value") - F.col("mean")) / F.col("sd"))
    j = j.where(F.abs("z") > z)
    return _label(j, "statistical_outlier").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity", "field", "value",
        F.round("z", 2).alias("z_score"))


def rejections(forms) -> DataFrame | None:
    """Submissions whose stored review status is exactly 'rejected'."""
    base = _tagged(forms, {"review_status": F.col("review_status")}, need=("review_status",))
    if base is None:
        return None
    return _label(base.where(F.col("review_status") == "rejected"), "surveycto_rejected").select(
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity", "review_status",
        F.lit("review_console").alias("source"))


# --------------------------------------------------------------------------- findings

def _detail(df: DataFrame, cols: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def as_findings(check: str, df: DataFrame | None) -> DataFrame | None:
    """Normalise one check's output to the flag-log finding shape with JSON detail."""
    if df is None:
        return None
    detail_cols = {
        "duplicate_phone": ["matched_uuid", "phone", "submission_date"],
        "speed_violation": ["duration_seconds", "p10_threshold"],
        "gps_out_of_region": ["region", "latitude", "longitude", "min_lat", "max_lat", "min_lon", "max_lon"],
        "gps_wrong_field_location": ["respondent_id", "latitude", "longitude", "expected_lat", "expected_lon",
                                     "location_name", "distance_metres", "tolerance_metres"],
        "gps_enumerator_clustering": ["enumerator_id", "submission_count", "centre_lat", "centre_lon",
                                      "spread_lat_m", "spread_lon_m", "threshold_m"],
        "statistical_outlier": ["field", "value", "z_score"],
        "surveycto_rejected": ["review_status", "source"],
    }[check]
    field = F.col("field") if check == "statistical_outlier" else F.lit(None).cast("string")
    return df.select("submission_uuid", "client_schema", "form_id", "flag_type", "severity",
                     field.alias("field"), _detail(df, detail_cols).alias("detail"))


def all_findings(forms, boxes: DataFrame | None, frame: DataFrame | None) -> DataFrame | None:
    """Union of every check that can run on the given forms."""
    found = [
        as_findings("duplicate_phone", duplicate_phones(forms)),
        as_findings("speed_violation", speeders(forms)),
        as_findings("gps_out_of_region", out_of_region(forms, boxes) if boxes is not None else None),
        as_findings("gps_wrong_field_location", wrong_location(forms, frame) if frame is not None else None),
        as_findings("gps_enumerator_clustering", clustered_enumerators(forms)),
        as_findings("statistical_outlier", outliers(forms)),
        as_findings("surveycto_rejected", rejections(forms)),
    ]
    return union_all(found)


def new_findings(found: DataFrame, log: DataFrame) -> DataFrame:
    """Findings not yet logged: same (submission, type) in any form means logged; for
    outliers the logged detail's field must match too. Flags are never withdrawn and
    findings are not de-duplicated among themselves."""
    logged = log.select("submission_uuid", "flag_type",
                        F.when(F.col("flag_type") == "statistical_outlier",
                               F.get_json_object("detail", "$.field")).alias("lfield")).distinct()
    cond = ((found["submission_uuid"] == logged["submission_uuid"]) & (found["flag_type"] == logged["flag_type"])
            & ((found["flag_type"] != "statistical_outlier") | (found["field"] == logged["lfield"])))
    return found.join(logged, cond, "left_anti")


def flag_rows(fresh: DataFrame, as_of: Column) -> DataFrame:
    """Flag-log rows of findings, stamped ``as_of``. Ids are a hash of the finding, so a rerun
    gives the same ones."""
    return fresh.select(
        F.xxhash64("submission_uuid", "flag_type", "form_id", "detail").alias("flag_id"),
        "submission_uuid", "client_schema", "form_id", "flag_type", "severity", "detail",
        as_of.alias("flagged_at"))


def append_to_log(log: DataFrame, fresh: DataFrame, as_of: Column) -> DataFrame:
    """The flag log after appending fresh findings."""
    rows = flag_rows(fresh, as_of)
    return log.select(*rows.columns).unionByName(rows)


# --------------------------------------------------------------------------- scoring

def enumerator_keys(forms) -> DataFrame | None:
    """(form_id, client_schema, submission_uuid, enumerator_id) for rows with a key."""
    parts = []
    for spec, df in forms:
        ek = _first_exact(df, ENUMERATOR_KEYS)
        if ek is None:
            continue
        parts.append(df.select(F.lit(spec.form_id).alias("form_id"),
                               F.lit(spec.client_schema).alias("client_schema"),
                               "submission_uuid", F.col(quote(ek)).cast("string").alias("enumerator_id")))
    base = union_all(parts)
    return None if base is None else base.where(F.col("enumerator_id").isNotNull())


def quality_score(critical: Column, high: Column, medium: Column) -> Column:
    """max(0, 100 - 10 critical - 5 high - 2 medium), not scaled by volume."""
    raw = F.lit(100) - critical * 10 - high * 5 - medium * 2
    return F.greatest(F.lit(0), raw).cast("decimal(5,2)")


def score_enumerators(forms, log: DataFrame) -> DataFrame | None:
    """Submissions and logged flags by severity per (form, enumerator), with a score.

    Flags are first counted per submission (one row per submission), then joined to
    the submission's enumerator and summed, so a busy enumerator is aggregated in
    parallel rather than in one task.
    """
    subs = enumerator_keys(forms)
    if subs is None:
        return None
    keys = ["form_id", "client_schema", "submission_uuid"]
    per_sub = log.groupBy(*keys).agg(
        F.count("*").alias("n_flags"),
        F.count_if(F.col("severity") == "critical").alias("n_critical"),
        F.count_if(F.col("severity") == "high").alias("n_high"),
        F.count_if(F.col("severity") == "medium").alias("n_medium"))
    j = subs.join(per_sub, keys, "left")
    agg = j.groupBy("enumerator_id", "form_id", "client_schema").agg(
        F.count("*").alias("total_submissions"),
        F.coalesce(F.sum("n_flags"), F.lit(0)).cast("bigint").alias("total_flags"),
        F.coalesce(F.sum("n_critical"), F.lit(0)).cast("bigint").alias("critical_flags"),
        F.coalesce(F.sum("n_high"), F.lit(0)).cast("bigint").alias("high_flags"),
        F.coalesce(F.sum("n_medium"), F.lit(0)).cast("bigint").alias("medium_flags"))
    return agg.withColumn("quality_score", quality_score(F.col("critical_flags"), F.col("high_flags"),
                                                         F.col("medium_flags")))
