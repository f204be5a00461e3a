"""Data quality: raw table checks, model checks and reconciliations between sources.

Every check returns a DataFrame of findings instead of asserting, so results can be stored, trended and joined.
"""
