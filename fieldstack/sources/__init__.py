"""Readers for the warehouse tables, captured webhook bodies and dropped files."""

from fieldstack.sources.tables import Warehouse, FormSpec, DEFAULT_FORMS

__all__ = ["Warehouse", "FormSpec", "DEFAULT_FORMS"]
