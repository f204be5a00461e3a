"""Normalization of inconsistently formatted codes and flags."""

from __future__ import annotations


def clean_code(code: str) -> str:
    """Trim and uppercase a currency or type code."""
    return f"upper(trim({code}))"


def is_yes(flag: str) -> str:
    """Parse a text flag as a boolean, treating null as false."""
    return f"coalesce(lower(trim({flag})) IN ('yes', 'y', 'true', '1'), false)"
