"""Passage-level deduplication: remove passages that also appear in an earlier document."""
