"""Reusable table operators: ordering, deduplication, upserts, numbering, reshaping and checks."""
