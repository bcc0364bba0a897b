"""Storage for job outputs and intermediate results."""

from orderloom.storage.patching import replace_keys
from orderloom.storage.scratch import materialize, materialized, scratch_folder
from orderloom.storage.tables import Store, Table

__all__ = [
    "Store",
    "Table",
    "materialize",
    "materialized",
    "replace_keys",
    "scratch_folder",
]
