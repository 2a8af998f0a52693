"""Reusable DataFrame transformations that neither depend on storage paths nor write tables."""
