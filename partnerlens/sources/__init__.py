"""Scans of the raw exports and sinks for published stage tables."""

from partnerlens.sources.sinks import latest_published, publish_table, write_single_csv, write_single_json
from partnerlens.sources.tables import SCHEMAS, empty_table, read_table

__all__ = ["SCHEMAS", "empty_table", "latest_published", "publish_table", "read_table",
           "write_single_csv", "write_single_json"]
