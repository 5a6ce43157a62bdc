"""Readers, writers and table maintenance."""
from stratus.sources.datasets import preview, write_dataset
from stratus.sources.merge import merge_by_key, write_bucketed
from stratus.sources.object_store import object_store_options
from stratus.sources.tables import read_table, register_views, table_path

__all__ = [
    "merge_by_key",
    "object_store_options",
    "preview",
    "read_table",
    "register_views",
    "table_path",
    "write_bucketed",
    "write_dataset",
]
