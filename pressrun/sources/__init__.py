"""Readers and writers: landed tables, API pages, the raw zone and the warehouse."""
