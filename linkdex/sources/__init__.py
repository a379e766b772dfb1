"""Readers for the friendship log and line tables, text-file readers, and the text sink."""
from linkdex.sources.tables import (
    EDGE_LOG_SCHEMA,
    LINES_SCHEMA,
    read_edge_log,
    read_line_table,
)
from linkdex.sources.text import (
    parse_adjacency,
    parse_index,
    parse_profiles,
    profile_fields,
    read_adjacency,
    read_index,
    read_numbered_lines,
    read_profiles,
)

__all__ = [
    "EDGE_LOG_SCHEMA",
    "LINES_SCHEMA",
    "parse_adjacency",
    "parse_index",
    "parse_profiles",
    "profile_fields",
    "read_edge_log",
    "read_index",
    "read_line_table",
    "read_numbered_lines",
    "read_profiles",
]
