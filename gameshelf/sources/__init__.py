"""Readers and writers for tables, snapshots, exports, reports and the catalog service."""
