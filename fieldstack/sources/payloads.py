"""Captured webhook deliveries: authentication and body parsing.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
JSON structure without inferring a schema from the data; items, fields and repeat
groups are then extracted with explicit target types (``array<variant>``,
``map<string,variant>``).
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType

from fieldstack.operators.common import bounded_broadcast, spread

#: Export field holding the submission key.
KEY_FIELD = "KEY"
_FORM_ID = r"^[A-Za-z0-9_-]+$"


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings as they are, JSON null as NULL, anything else as
    JSON text."""
    t = F.schema_of_variant(v)
    return F.when(t == "STRING", v.cast("string")).when(t == "VOID", F.lit(None).cast("string")).otherwise(F.to_json(v))


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL for invalid JSON), ``_array`` (its elements when it
    is an array) and ``kind``: 'array', 'object', 'scalar' or 'invalid'.

    Each derived value is its own column so later expressions reuse it instead of
    re-walking the document."""
    # An object that repeats a name is valid JSON; its last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.try_validate_utf8(F.col("body").cast("string")))
    p = requests.withColumn("doc", doc)
    p = p.withColumn("_array", F.try_variant_get(F.col("doc"), "$", "array<variant>"))
    kind = (F.when(F.col("doc").isNull(), "invalid").when(F.col("_array").isNotNull(), "array")
            .when(is_object(F.col("doc")), "object").otherwise("scalar"))
    return p.withColumn("kind", kind)


def items_of(doc: Column, kind: Column) -> Column:
    """Submission items: the array's elements, or a lone object as a one-item list."""
    return F.when(kind == "array", F.col("_array")).when(kind == "object", F.array(doc))


def holds_key(item: Column) -> Column:
    """True when the item is an object with a KEY field (whatever its value)."""
    return F.try_variant_get(item, f"$.{KEY_FIELD}", "variant").isNotNull()


def signature_method(signature: Column) -> Column:
    return F.when(signature.isNotNull() & (signature != ""), "signature").otherwise("token")


def verified_column(secret: str) -> Column:
    """Arrow-batched check of the HMAC-SHA256 signature (or, without one, the token).

    The secret travels inside the function's closure, so it never appears in query
    plans or logs; comparison is constant-time and case-sensitive.
    """
    key = secret.encode("utf-8")

    @F.pandas_udf(BooleanType())
    def _verify(body: pd.Series, signature: pd.Series, token: pd.Series) -> pd.Series:
        out = []
        for b, s, t in zip(body, signature, token):
            if isinstance(s, str) and s != "":
                digest = hmac.new(key, bytes(b) if b is not None else b"", hashlib.sha256).hexdigest()
                out.append(hmac.compare_digest(digest.encode(), s.encode("utf-8", "replace")))
            else:
                out.append(isinstance(t, str) and hmac.compare_digest(t.encode("utf-8", "replace"), key))
        return pd.Series(out, dtype=bool)

    return _verify(F.col("body"), F.col("signature"), F.col("token"))


def verify(requests: DataFrame, secret: str) -> DataFrame:
    """request_id, method and verified for every captured request."""
    requests = spread(requests)
    return requests.select("request_id", signature_method(F.col("signature")).alias("method"),
                           verified_column(secret).alias("verified"))


def export_items(requests: DataFrame) -> DataFrame:
    """One row per item of array bodies; non-array bodies give one error row."""
    p = parse_bodies(spread(requests))
    arrays = p.where(F.col("kind") == "array").select(
        "request_id", F.posexplode("_array").alias("item_index", "item"))
    arrays = arrays.select("request_id", "item_index",
                           F.try_variant_get(F.col("item"), "$", "map<string,variant>").alias("_fields"),
                           F.try_variant_get(F.col("item"), f"$.{KEY_FIELD}", "variant").alias("_key"))
    arrays = arrays.select(
        "request_id", F.col("item_index").cast("int").alias("item_index"),
        variant_text(F.col("_key")).alias("key"), F.size("_fields").cast("int").alias("field_count"),
        F.lit(None).cast("string").alias("error"))
    others = p.where(F.col("kind") != "array").select(
        "request_id", F.lit(None).cast("int").alias("item_index"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("int").alias("field_count"),
        F.when(F.col("kind") == "invalid", "invalid_json").otherwise("not_array").alias("error"))
    return arrays.unionByName(others)


def route(requests: DataFrame, registry: DataFrame, secret: str) -> DataFrame:
    """Verified requests classified as refused, dead_letter or accepted.

    Keeps the parsed items (``items``) and arrival fields for later steps.
    ``registry`` is the small, size-checked active-form table.
    """
    verified = spread(requests).withColumn("_ok", verified_column(secret)).where(F.col("_ok")).drop("_ok")
    active = registry.where(F.col("active")).select(F.col("form_id").alias("_fid"), "client_schema", "client")
    j = verified.join(bounded_broadcast(active), F.col("form_id") == F.col("_fid"), "left")
    mapped = F.col("form_id").rlike(_FORM_ID) & F.col("_fid").isNotNull()
    p = parse_bodies(j.withColumn("_mapped", mapped)).withColumn("items", items_of(F.col("doc"), F.col("kind")))
    p = p.withColumn("_keyed", F.coalesce((F.size("items") > 0) & F.forall("items", holds_key), F.lit(False)))
    p = p.withColumn("outcome", F.when(~F.col("_mapped"), "refused").when(F.col("kind") == "invalid", "dead_letter")
                     .when(~F.col("_keyed"), "dead_letter").otherwise("accepted"))
    mapped = F.col("_mapped")
    outcome = F.col("outcome")
    reason = (F.when(~mapped, "unmapped_form").when(F.col("kind") == "invalid", "malformed_json")
              .when(~F.col("_keyed"), "missing_key"))
    return p.select(
        "request_id", "form_id", F.when(mapped, F.col("client_schema")).alias("client_schema"),
        F.when(mapped, F.col("client")).alias("client"), outcome.alias("outcome"), reason.alias("reason"),
        F.when(outcome == "accepted", F.size("items")).cast("int").alias("items_count"),
        "items", "body", "received_at")


def accepted_items(routed: DataFrame) -> DataFrame:
    """One row per item of accepted requests with its top-level fields as a map."""
    acc = routed.where(F.col("outcome") == "accepted")
    rows = acc.select("request_id", "form_id", "client_schema", "received_at",
                      F.posexplode("items").alias("item_index", "item"))
    return rows.select("request_id", "form_id", "client_schema", "received_at",
                       F.col("item_index").cast("int").alias("item_index"),
                       variant_text(F.variant_get(F.col("item"), "$.KEY", "variant")).alias("submission_uuid"),
                       F.variant_get(F.col("item"), "$", "map<string,variant>").alias("fields"))
