"""Ingestion steps: flattening submissions, repeat groups, schema fingerprints and
drift, keyed merges of batches into stored tables, and run-state folding.

Merges are expressed as grouped reductions that are order-insensitive: every
candidate value carries the arrival order of its batch, and ``max_by`` / ``min_by``
pick the winner. Applying requests one by one, in one batch, or in micro-batches
in any arrival order therefore gives the same table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldstack.functions import quote
from fieldstack.sources.commits import BUCKET, bucket_of
from fieldstack.sources.payloads import KEY_FIELD, is_list, is_object, variant_text

#: Stored name of the export key.
KEY_COLUMN = "submission_uuid"
#: Field names never treated as multi-select answers when profiling.
PROFILE_SCALARS = ("KEY", "SubmissionDate", "CompletionDate", "starttime", "endtime", "review_status",
                   "deviceid", "int_name")


def item_order() -> Column:
    return F.struct("received_at", "request_id", "item_index")


def flatten(items: DataFrame) -> DataFrame:
    """Long (request, item, field, value) rows of non-list fields; KEY becomes
    submission_uuid; a request whose items all lack review_status gets 'unknown'."""
    has_status = F.map_contains_key("fields", F.lit("review_status"))
    req_status = items.groupBy("request_id").agg(F.max(has_status.cast("int")).alias("_has_status"))
    e = items.select("request_id", "form_id", "client_schema", "received_at", "item_index", "submission_uuid",
                     F.explode("fields").alias("field", "v"))
    e = e.where(~is_list(F.col("v")))
    long = e.select("request_id", "form_id", "client_schema", "received_at", "item_index", "submission_uuid",
                    F.when(F.col("field") == KEY_FIELD, F.lit(KEY_COLUMN)).otherwise(F.col("field")).alias("field"),
                    variant_text(F.col("v")).alias("value"))
    defaults = (items.join(req_status.where(F.col("_has_status") == 0), "request_id", "left_semi")
                .select("request_id", "form_id", "client_schema", "received_at", "item_index", "submission_uuid",
                        F.lit("review_status").alias("field"), F.lit("unknown").alias("value")))
    return long.unionByName(defaults)


def repeat_rows(items: DataFrame) -> DataFrame:
    """Child rows of list fields: object elements keyed by parent and zero-based
    position (non-objects use up a position), with their fields as text."""
    e = items.select("request_id", "form_id", "received_at", "item_index",
                     F.col("submission_uuid").alias("_parent_uuid"), F.explode("fields").alias("group_name", "v"))
    e = e.where(is_list(F.col("v")))
    x = e.select("request_id", "form_id", "received_at", "item_index", "_parent_uuid", "group_name",
                 F.posexplode(F.expr("variant_get(v, '$', 'array<variant>')")).alias("_repeat_index", "el"))
    x = x.where(is_object(F.col("el")))
    fields = F.transform_values(F.variant_get(F.col("el"), "$", "map<string,variant>"), lambda k, v: variant_text(v))
    return x.select("request_id", "form_id", "received_at", "item_index", "_parent_uuid", "group_name",
                    F.col("_repeat_index").cast("int").alias("_repeat_index"), fields.alias("fields"))


def field_names(items: DataFrame) -> DataFrame:
    """(form_id, field_names sorted in binary order) over the items of each form."""
    names = items.select("form_id", F.explode(F.map_keys("fields")).alias("name")).distinct()
    return names.groupBy("form_id").agg(F.array_sort(F.collect_list("name")).alias("field_names"))


def manifest_hash(names: Column) -> Column:
    """First 16 hex digits of SHA-256 of the names as a JSON array with ', ' separators."""
    quoted = F.transform(names, lambda n: F.regexp_extract(F.to_json(F.array(n)), r"^\[(.*)\]$", 1))
    text = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return F.substring(F.sha2(text, 256), 1, 16)


def fingerprint(items: DataFrame) -> DataFrame:
    names = field_names(items)
    return names.select("form_id", "field_names", manifest_hash(F.col("field_names")).alias("version_hash"))


def drift(prints: DataFrame, versions: DataFrame) -> DataFrame:
    """Incoming field sets against each form's latest manifest."""
    latest = versions.groupBy("form_id").agg(F.max_by("column_manifest", "detected_at").alias("_manifest"))
    j = prints.join(latest, "form_id", "left")
    inc, man = F.col("field_names"), F.col("_manifest")
    empty = F.array().cast("array<string>")
    added = F.array_sort(F.array_except(inc, man))
    omitted = F.array_sort(F.array_except(man, inc))
    kind = (F.when(man.isNull(), "baseline").when((F.size(added) == 0) & (F.size(omitted) == 0), "unchanged")
            .when(F.size(added) == 0, "subset").otherwise("extension"))
    merged = (F.when(kind == "baseline", F.array_sort(F.array_distinct(inc)))
              .when(kind == "extension", F.array_sort(F.array_union(man, inc))))
    return j.select("form_id", kind.alias("drift"),
                    F.when(kind == "baseline", empty).otherwise(added).alias("added"),
                    F.when(kind == "baseline", empty).otherwise(omitted).alias("omitted"),
                    merged.alias("merged"), F.when(merged.isNotNull(), manifest_hash(merged)).alias("new_hash"))


def version_history(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Each request's field names against its form's manifest in force before it.

    A manifest grows by every request's new names, so it follows from the request that
    brought each name first. That list is as long as the form is wide, not as its requests
    are many; every request is then judged by itself.
    """
    none = F.array().cast("array<string>")
    latest = versions.groupBy("form_id").agg(F.array_distinct(F.max_by("column_manifest", "detected_at")).alias("start"))
    named = items.select("form_id", F.struct("received_at", "request_id").alias("at"),
                         F.explode(F.map_keys("fields")).alias("name"))
    requests = (items.select("form_id", F.struct("received_at", "request_id").alias("at"), F.map_keys("fields").alias("names"))
                .groupBy("form_id", "at").agg(F.array_distinct(F.flatten(F.collect_set("names"))).alias("incoming")))
    firsts = (named.groupBy("form_id", "name").agg(F.min("at").alias("at"))
              .groupBy("form_id").agg(F.collect_list(F.struct("at", "name")).alias("firsts"), F.min("at").alias("opened")))
    r = requests.join(firsts.join(latest, "form_id", "left"), "form_id")
    met = F.filter("firsts", lambda f: f["at"] < F.col("at"))
    r = r.withColumn("before", F.array_union(F.coalesce("start", none), F.transform(met, lambda f: f["name"])))
    baseline = F.col("start").isNull() & (F.col("at") == F.col("opened"))
    r = r.withColumn("new", F.array_sort(F.array_except("incoming", "before")))
    kind = (F.when(baseline, "baseline").when(F.size("new") > 0, "extension")
            .when(F.size("incoming") == F.size("before"), "unchanged").otherwise("subset"))
    opening = F.transform(F.filter("firsts", lambda f: f["at"] == F.col("opened")), lambda f: f["name"])
    return r.select(
        F.col("at.request_id").alias("request_id"), "form_id", kind.alias("drift"),
        F.when(baseline, none).otherwise(F.col("new")).alias("added"),
        F.array_sort(F.array_union("before", "incoming")).alias("manifest"),
        (F.array_sort("incoming") != F.array_sort(F.coalesce("start", opening))).alias("strict_halt"),
        F.col("at.received_at").alias("received_at")).withColumn("version_hash", manifest_hash(F.col("manifest")))


def profile(items: DataFrame) -> DataFrame:
    """Per form and top-level field: presence, list and spaced-string counts and kind."""
    e = items.select("form_id", F.explode("fields").alias("field", "v"))
    t = F.schema_of_variant(F.col("v"))
    spaced = (t == "STRING") & F.trim(F.col("v").cast("string")).contains(" ")
    agg = e.groupBy("form_id", "field").agg(
        F.count("*").alias("present"), F.count_if(t.startswith("ARRAY")).alias("lists"),
        F.count_if(spaced).alias("spaced"))
    kind = (F.when(F.col("lists") > 0, "repeat_group")
            .when((F.col("spaced") > 0) & ~F.col("field").isin(*PROFILE_SCALARS), "multi_select").otherwise("scalar"))
    return agg.withColumn("kind", kind)


# ------------------------------------------------------------------ keyed merges

def batch_candidates(long: DataFrame, per_request: bool = True) -> DataFrame:
    """Candidate values for each (form, key, field) a batch touches.

    For each batch (a request, or everything at once) and key, the key's last item
    supplies every field present anywhere in the batch, NULL where that item lacks
    it. ``_order`` is the arrival order of that last item.
    """
    batch = ["form_id", "request_id"] if per_request else ["form_id"]
    last = long.groupBy(*batch, KEY_COLUMN).agg(F.max(item_order()).alias("_order"))
    fields = long.where(F.col("field") != KEY_COLUMN).select(*batch, "field").distinct()
    pairs = last.join(fields, batch)
    vals = long.where(F.col("field") != KEY_COLUMN).select(
        "form_id", KEY_COLUMN, "field", "value", item_order().alias("_order"))
    return pairs.join(vals, ["form_id", KEY_COLUMN, "field", "_order"], "left").select(
        "form_id", KEY_COLUMN, "field", "value", "_order")


def request_values(routed: DataFrame) -> DataFrame:
    """What accepted requests bring: one row per request and key, whose ``values`` are the
    candidates that ``batch_candidates`` gives for it as (field, value).

    A request is one row, so its fields and the last item of each key are found within that row.
    """
    def texts(item: Column) -> Column:
        fields = F.variant_get(item, "$", "map<string,variant>")
        scalars = F.map_filter(fields, lambda _, v: ~is_list(v))
        return F.struct(variant_text(F.variant_get(item, f"$.{KEY_FIELD}", "variant")).alias("key"),
                        F.transform_values(scalars, lambda _, v: variant_text(v)).alias("fields"),
                        F.map_contains_key(fields, F.lit("review_status")).alias("has_status"))

    arrival = ["form_id", "request_id", "received_at"]
    r = routed.where(F.col("outcome") == "accepted").select(*arrival, F.transform("items", texts).alias("_items"))
    r = r.withColumn("_default", F.when(~F.exists("_items", lambda i: i["has_status"]), F.lit("unknown")))
    r = r.withColumn("_keys", F.array_sort(F.filter(
        F.transform("_items", lambda i, at: F.struct(i["key"].alias("key"), at.alias("at"), (F.size(i["fields"]) > 0).alias("filled"))),
        lambda k: k["filled"] | F.col("_default").isNotNull())))
    last = F.filter("_keys", lambda k, n: (n == F.size("_keys") - 1) | ~F.get("_keys", n + 1)["key"].eqNullSafe(k["key"]))
    names = F.array_distinct(F.flatten(F.transform("_items", lambda i: F.map_keys(i["fields"]))))
    names = F.array_except(names, F.array(F.lit(KEY_FIELD), F.lit(KEY_COLUMN)))
    r = r.select(*arrival, "_default", names.alias("_names"), F.explode(F.transform(
        last, lambda k: F.struct(k["key"].alias("key"), k["at"].alias("item_index"), F.get("_items", k["at"])["fields"].alias("fields")))).alias("_i"))
    r = r.select(*arrival, "_default", "_names", "_i.*")
    known = F.col("key").isNotNull()  # rows without a key match none
    values = F.transform("_names", lambda n: F.struct(n.alias("field"), F.when(known, F.col("fields")[n]).alias("value")))
    default = F.when(F.col("_default").isNotNull(), F.array(F.struct(
        F.lit("review_status").alias("field"), F.when(known, F.col("_default")).alias("value"))))
    return r.select("form_id", F.col("key").alias(KEY_COLUMN), item_order().alias("_order"),
                    F.coalesce(F.concat(values, default), values).alias("values"))


def reduce_requests(packed: DataFrame, buckets: int = 0) -> DataFrame:
    """``reduce_candidates`` of what ``request_values`` found. Rows are shuffled once, with all
    values of a submission together."""
    if buckets:
        packed = packed.withColumn(BUCKET, bucket_of(KEY_COLUMN, buckets)).repartition(BUCKET)
    else:
        packed = packed.repartition("form_id", KEY_COLUMN)
    place = [BUCKET] if buckets else []
    return _latest(packed.select(*place, "form_id", KEY_COLUMN, "_order", F.inline("values")), place)


def reduce_candidates(cands: DataFrame, buckets: int = 0) -> DataFrame:
    """Latest candidate per (form, key, field); associative, so state from earlier
    runs can be unioned in and reduced again. With ``buckets``, the rows come with their
    BUCKET and lie bucket by bucket, ready to be written."""
    place = [BUCKET] if buckets else []
    if buckets:
        cands = cands.withColumn(BUCKET, bucket_of(KEY_COLUMN, buckets)).repartition(BUCKET)
    return _latest(cands, place)


def _latest(cands: DataFrame, place: list[str]) -> DataFrame:
    return cands.groupBy(*place, "form_id", KEY_COLUMN, "field").agg(F.max(F.struct("_order", "value")).alias("_w")).select(
        "form_id", KEY_COLUMN, "field", F.col("_w.value").alias("value"), F.col("_w._order").alias("_order"), *place)


def storable_names(columns: list[str], fields: list[str]) -> dict[str, str]:
    """Column name of every field. Tables can't hold names that differ only by case, so the
    later of two such names gets a suffix that depends on its spelling alone."""
    taken, names = {c.lower(): c for c in columns}, {}
    for field in fields:
        name = field
        if taken.setdefault(field.lower(), field) != field:
            name = f"{field}_{zlib.crc32(field.encode()):08x}"
        names[field] = name
    return names


def merge_into(stored: DataFrame, winners: DataFrame, fields: list[str], as_of: Column,
               touched_column: str = "updated_at", buckets: int = 0) -> DataFrame:
    """Apply winning field values to a stored table keyed by submission_uuid.

    Fields the batch carried overwrite (NULL included); other columns keep stored
    values; unseen fields become new text columns; touched rows get ``as_of``.
    ``fields`` (distinct field names, read from the schema side on the driver) fixes
    the pivot's columns.

    With ``buckets``, the rows come with their BUCKET and lie bucket by bucket, ready to be
    written: they are shuffled once for the merge and the write.
    """
    names = storable_names(stored.columns, fields)
    renamed = {f: n for f, n in names.items() if f != n}
    if renamed:
        winners = winners.replace(renamed, subset=["field"])
    fields = list(names.values())
    wide = (winners.groupBy(KEY_COLUMN).pivot("field", fields)
            .agg(F.first(F.struct(F.col("value").alias("v")))))
    idx = {f: f"_{i}" for i, f in enumerate(fields)}
    batch = wide.select(F.struct(F.col(KEY_COLUMN).alias("key"), *[F.col(quote(f)).alias(i) for f, i in idx.items()]).alias("_b"))
    old = stored.select(F.struct(*[F.col(quote(c)) for c in stored.columns]).alias("_s"))
    rows = _paired_by_bucket(old, batch, buckets) if buckets else _paired(old, batch)
    s, b, types = F.col("_s"), F.col("_b"), dict(stored.dtypes)

    def merged(c: str) -> Column:
        if c == touched_column:
            return F.when(b.isNotNull(), as_of.cast(types[c])).otherwise(s[c])
        if c in idx:
            return F.when(b[idx[c]].isNotNull(), b[idx[c]]["v"].try_cast(types[c])).otherwise(s[c])
        return s[c]

    out = [F.coalesce(s[KEY_COLUMN], b["key"]).alias(KEY_COLUMN), *[merged(c).alias(c) for c in stored.columns if c != KEY_COLUMN]]
    out += [b[idx[f]]["v"].alias(f) for f in sorted(set(fields) - set(stored.columns))]
    if touched_column not in stored.columns:
        out.append(F.when(b.isNotNull(), as_of).alias(touched_column))
    return rows.select(*out, *([BUCKET] if buckets else []))


def _paired(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows (``_s``) with what the batch has for their key (``_b``), and the batch's new
    keys. A small batch is broadcast, so that the stored table isn't shuffled."""
    # The batch feeds three joins: store it once (reliable checkpoint, lineage cut)
    # so it is computed once and its real size guides the join strategy.
    from fieldstack.session import checkpoint_dir
    checkpoint_dir(old.sparkSession)
    batch = batch.checkpoint(eager=True)
    same = F.col(f"_s.{KEY_COLUMN}") == F.col("_b.key")
    known = old.join(batch, same, "left_semi").select(F.col(f"_s.{KEY_COLUMN}").alias("_known"))
    new = batch.join(known, F.col("_b.key") == F.col("_known"), "left_anti")
    return old.join(batch, same, "left").unionByName(new, allowMissingColumns=True)


def _paired_by_bucket(old: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """The same pairs, brought together bucket by bucket."""
    both = old.withColumn("_key", F.col(f"_s.{KEY_COLUMN}")).unionByName(
        batch.withColumn("_key", F.col("_b.key")), allowMissingColumns=True)
    both = both.withColumn(BUCKET, bucket_of("_key", buckets)).repartition(BUCKET)
    key = Window.partitionBy(BUCKET, "_key")
    both = both.withColumn("_known", F.max(F.col("_s").isNotNull()).over(key)).withColumn("_new", F.first("_b", ignorenulls=True).over(key))
    has_key = F.col("_key").isNotNull()  # rows without a key match none
    return both.where(F.col("_s").isNotNull() | ~(F.col("_known") & has_key)).select(
        "_s", F.when(F.col("_s").isNull() | has_key, F.when(F.col("_s").isNull(), F.col("_b")).otherwise(F.col("_new"))).alias("_b"), BUCKET)


def first_writes(children: DataFrame) -> DataFrame:
    """First write per (form, parent, group, position) wins; later edits are ignored."""
    return children.groupBy("form_id", "_parent_uuid", "group_name", "_repeat_index").agg(
        F.min_by(F.struct("fields", item_order().alias("_order")), item_order()).alias("_w")).select(
        "form_id", "_parent_uuid", "group_name", "_repeat_index", F.col("_w.fields").alias("fields"),
        F.col("_w._order").alias("_order"))


def keyed_upsert(target: DataFrame, rows: DataFrame, keys: list[str], update: list[str], as_of: Column,
                 order: Column) -> DataFrame:
    """Upsert ``rows`` into ``target`` on ``keys``: the last row (by ``order``) of a key
    sets ``update`` columns and updated_at; created_at survives, new keys get ``as_of``.
    """
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*update), order).alias("_w"))
    t = target.alias("t")
    j = t.join(last.alias("n"), [F.col(f"t.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys], "full")
    hit = F.col("n._w").isNotNull()
    out = [F.coalesce(F.col(f"t.{k}"), F.col(f"n.{k}")).alias(k) for k in keys]
    for c in update:
        out.append(F.when(hit, F.col(f"n._w.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(F.col(f"t.{keys[0]}").isNull() & hit, as_of).otherwise(F.col("t.created_at")).alias("created_at"))
    out.append(F.when(hit, as_of).otherwise(F.col("t.updated_at")).alias("updated_at"))
    return j.select(*out)
