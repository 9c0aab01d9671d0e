"""Reusable warehouse operators: upserts, integrity checks and publishing."""
