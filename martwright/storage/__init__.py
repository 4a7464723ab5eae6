"""Storage for output tables and intermediate results."""

from martwright.storage.table import StoredTable
from martwright.storage.workspace import Scratch, checkpoint, materialize, new_folder

__all__ = ["Scratch", "StoredTable", "checkpoint", "materialize", "new_folder"]
