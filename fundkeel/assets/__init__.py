"""Asset-level analytics for fund investments, gross of fees and carried interest."""
