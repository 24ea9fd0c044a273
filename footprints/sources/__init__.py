"""Readers that turn raw inputs into typed DataFrames."""

from footprints.sources.tables import read_table

__all__ = ["read_table"]
