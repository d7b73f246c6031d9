"""Readers: the bulk dump, landed feed records, flat delimited tables, feed pages and snapshots."""
