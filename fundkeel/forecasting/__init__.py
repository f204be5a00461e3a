"""Models fitted to fund history: drawdown rates, next-year calls, exits, J-curve clusters and valuation anomalies."""
