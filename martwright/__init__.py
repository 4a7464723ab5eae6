"""Commerce and marketing data marts on Spark."""

from martwright.session import build_session
from martwright.sources import Sources
from martwright.storage import StoredTable

__all__ = ["Sources", "StoredTable", "build_session"]
