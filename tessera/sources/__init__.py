"""Readers and writers."""

from tessera.sources.tables import read_table

__all__ = ["read_table"]
