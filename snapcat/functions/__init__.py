"""Column functions: tag lists, number parsing, time formatting, versions, JSON records.

All of them build Catalyst expressions from built-in Spark functions, so they run
inside whole-stage code generation and never call back into Python.
"""

from snapcat.functions.json_records import is_json_object, parse_record, record_field, record_text
from snapcat.functions.tags import has_tag, join_tags, split_tags
from snapcat.functions.text import blank_to_null, is_blank, parse_decimal, parse_integer, parse_whole_number
from snapcat.functions.time import epoch_day, epoch_to_iso, epoch_to_timestamp
from snapcat.functions.versions import path_version

__all__ = [
    "blank_to_null", "epoch_day", "epoch_to_iso", "epoch_to_timestamp", "has_tag",
    "is_blank", "is_json_object", "join_tags", "parse_decimal", "parse_integer", "parse_whole_number",
    "parse_record", "path_version", "record_field", "record_text", "split_tags",
]
