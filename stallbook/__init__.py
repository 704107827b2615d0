"""Reporting, order processing and table maintenance for a multi-seller marketplace on Apache Spark."""

from stallbook.session import build_session
from stallbook.sources.shop import Shop
from stallbook.sources.store import Store

__all__ = ["Shop", "Store", "build_session"]
