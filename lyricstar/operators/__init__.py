"""Generic DataFrame operators for incremental warehouse maintenance.

They know nothing about lyrics: keys, columns and tables are arguments, so the
same operators run on any keyed table (the tests also run them on customers,
orders and events).
"""

from lyricstar.operators.history import (
    append_unseen,
    audit_columns,
    latest_version,
    validity_intervals,
)
from lyricstar.operators.keys import assign_surrogate_keys
from lyricstar.operators.merge import upsert, upsert_sources
from lyricstar.operators.changes import apply_changes, count_changes, table_changes
from lyricstar.operators.quality import (
    check_columns,
    check_foreign_key,
    check_primary_key,
)
from lyricstar.operators.aggregates import canonicalize_names

__all__ = [
    "append_unseen",
    "audit_columns",
    "latest_version",
    "validity_intervals",
    "assign_surrogate_keys",
    "upsert",
    "upsert_sources",
    "apply_changes",
    "count_changes",
    "table_changes",
    "check_columns",
    "check_foreign_key",
    "check_primary_key",
    "canonicalize_names",
]
