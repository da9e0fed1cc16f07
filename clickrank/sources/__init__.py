"""Reads: declared-schema tables, profile decoding, list parsing and keyed-table scans."""
