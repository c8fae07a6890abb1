"""Readers for exports and input tables, and idempotent writers for results."""
