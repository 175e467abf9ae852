"""Reading and writing tables."""
from quarry.sources.tables import read_delimited, read_json_lines, read_table, write_table

__all__ = [ "read_delimited", "read_json_lines", "read_table", "write_table"]
