"""Listening-history analytics on Spark: load plays into a star schema and report on them."""

from spinlog.functions.clock import Clock
from spinlog.history import History
from spinlog.sources.warehouse import Warehouse

__all__ = ["Clock", "History", "Warehouse"]
