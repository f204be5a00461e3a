"""Investor analytics: stakes, cash flow allocation, statements, exposure and fundraising."""
