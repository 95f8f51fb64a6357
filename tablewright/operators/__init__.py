"""Reusable DataFrame-to-DataFrame steps: filling, deduplication, profiles, mappings."""
