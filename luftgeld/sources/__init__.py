"""Readers for landed tables and files, and writers for curated outputs."""

from luftgeld.sources.landed import LANDED_SCHEMAS, read_landed, require_columns

__all__ = ["LANDED_SCHEMAS", "read_landed", "require_columns"]
