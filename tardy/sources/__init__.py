"""Sources and sinks: declared-schema readers, layered table storage and table generators."""

from tardy.sources.inputs import Inputs, load_inputs, read_feed, read_lookup, table_path
from tardy.sources.store import LayerStore, SchemaMismatchError, lake_root, shared_root

__all__ = [
    "Inputs",
    "LayerStore",
    "SchemaMismatchError",
    "lake_root",
    "load_inputs",
    "read_feed",
    "read_lookup",
    "shared_root",
    "table_path",
]
