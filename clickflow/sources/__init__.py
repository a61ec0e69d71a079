"""Readers and writers: raw JSON feeds, stored tables, listings, CSV."""
