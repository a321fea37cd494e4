"""Reusable DataFrame operators: lookups, deduplication, reports, audits."""
