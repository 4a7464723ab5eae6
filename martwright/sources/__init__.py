"""Definitions and readers for the shop platform's raw tables."""

from martwright.sources.reader import Source, Sources, once_per_sources, open_sources
from martwright.sources.tables import ITEM_KEY, ITEM_ORDER_KEY, ORDER_KEY, TABLES

__all__ = [
    "ITEM_KEY",
    "ITEM_ORDER_KEY",
    "ORDER_KEY",
    "TABLES",
    "Source",
    "Sources",
    "once_per_sources",
    "open_sources",
]
