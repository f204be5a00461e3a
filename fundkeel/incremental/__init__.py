"""Stored tables that are updated incrementally instead of rebuilt. Applying an increment is idempotent."""
