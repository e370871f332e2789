"""Inputs and outputs: text lines, key files, delimited records, JDBC tables, file listings and text sinks."""

from batchlens.sources.files import file_inventory
from batchlens.sources.jdbc import export_jdbc, read_jdbc, write_jdbc
from batchlens.sources.published import show_latest
from batchlens.sources.sinks import (
    overwrite_output,
    preview,
    read_formatted,
    write_formatted,
    write_kv_text,
    write_text_rows,
)
from batchlens.sources.text import (
    from_range,
    from_rows,
    read_delimited,
    read_key_files,
    read_kv_text,
    read_lines,
    read_table,
    read_tree,
    split_to_text,
    type_text_columns,
)
from batchlens.sources.trees import list_tree, read_written_tree, write_tree

__all__ = [
    "file_inventory",
    "export_jdbc",
    "read_jdbc",
    "write_jdbc",
    "overwrite_output",
    "preview",
    "read_formatted",
    "write_formatted",
    "write_kv_text",
    "write_text_rows",
    "from_range",
    "from_rows",
    "read_delimited",
    "read_key_files",
    "read_kv_text",
    "read_lines",
    "read_table",
    "read_tree",
    "split_to_text",
    "type_text_columns",
    "show_latest",
    "list_tree",
    "read_written_tree",
    "write_tree",
]
