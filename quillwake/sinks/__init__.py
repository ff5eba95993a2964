"""Idempotent writers that can be retried after an interruption without data loss or duplicates."""
