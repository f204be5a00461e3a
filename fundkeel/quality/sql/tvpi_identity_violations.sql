SELECT nav_id, fund_id, valuation_date, dpi, rvpi, tvpi, abs(tvpi - dpi - rvpi) AS gap
FROM positions()
WHERE gap > 0.000001
