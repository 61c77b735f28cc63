"""Reusable column expressions."""

from millstat.functions import columns

__all__ = ["columns"]
