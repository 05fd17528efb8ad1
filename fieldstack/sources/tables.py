"""Access to the stored warehouse tables.

A warehouse is a folder holding one Parquet dataset per table. Control tables
(registry, quotas, boxes, versions) are small; form tables, logs and payloads grow
with fieldwork. Every read is lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever a job finally selects.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldstack.operators.common import union_all
from fieldstack.sources.commits import CommittedTables
from fieldstack.sources.files import path_exists


@dataclass(frozen=True)
class FormSpec:
    """A questionnaire and the stored table holding its submissions."""
    form_id: str
    client_schema: str
    table: str
    client: str | None = None


#: Stored layout of the three fielded forms: form id, client schema, table name, client.
DEFAULT_FORMS: tuple[FormSpec, ...] = (
    FormSpec("network_appraisal", "client_telco", "appraisal_responses", "client_telco"),
    FormSpec("household_census", "client_internal", "census_responses", "client_internal"),
    FormSpec("shop_audit", "client_fmcg", "retail_responses", "client_fmcg"),
)

#: The as-of instant reports are computed for when a job is not given one.
DEFAULT_AS_OF = "2026-06-29 00:00:00"


class Warehouse:
    """Lazy handle on a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, forms: tuple[FormSpec, ...] = DEFAULT_FORMS,
                 as_of: str = DEFAULT_AS_OF, overlay: CommittedTables | None = None):
        """``overlay``: what loads have stored so far. Its tables take precedence over those
        under ``root``; its logs go on where those under ``root`` end."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.overlay = overlay
        self.forms = forms
        self.as_of = as_of
        self._cache: dict[str, DataFrame | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        df = self.maybe(name)
        if df is None:
            raise FileNotFoundError(self.path(name))
        return df

    def maybe(self, name: str) -> DataFrame | None:
        """The table, or None when the warehouse does not hold it."""
        if name not in self._cache:
            newer = self.overlay.read(name) if self.overlay else None
            table = None
            if (newer is None or self.overlay.is_log(name)) and self.exists(name):
                table = self.spark.read.parquet(self.path(name))
            self._cache[name] = union_all([table, newer], allow_missing=True)
        return self._cache[name]

    def as_of_col(self):
        return F.lit(self.as_of).cast("timestamp")

    @cached_property
    def _active(self) -> list[FormSpec]:
        """The registry's active forms. The registry is a small control table (one row per
        questionnaire), read on the driver to decide which tables a plan reads."""
        registry = self.maybe("registered_forms")
        if registry is None:
            return []
        rows = registry.where("active").select("form_id", "client_schema", "client", "table_name").orderBy("form_id")
        return [FormSpec(r["form_id"], r["client_schema"], r["table_name"], r["client"]) for r in rows.collect()]

    @cached_property
    def registered_names(self) -> dict[str, str]:
        """The table name that the registry gives each active form."""
        return {f.form_id: f.table for f in self._active}

    @cached_property
    def all_forms(self) -> tuple[FormSpec, ...]:
        """The forms with a known layout, then every other active form of the registry,
        whose stored table has the name given there."""
        known = {f.form_id for f in self.forms}
        return (*self.forms, *(f for f in self._active if f.form_id not in known))

    def form(self, form_id: str) -> FormSpec | None:
        for f in self.all_forms:
            if f.form_id == form_id:
                return f
        return None

    def form_frames(self) -> list[tuple[FormSpec, DataFrame]]:
        """(spec, stored table) of each fielded form whose table exists."""
        out = []
        for spec in self.all_forms:
            df = self.maybe(spec.table)
            if df is not None:
                out.append((spec, df))
        return out

    def active_forms(self) -> list[tuple[str, str, str | None, DataFrame | None]]:
        """(form_id, client_schema, client, table or None) per active registered form."""
        return [(f.form_id, f.client_schema, f.client, self.maybe(self.form(f.form_id).table)) for f in self._active]
