SELECT * EXCLUDE (nav_id, vintage_year, quarter_sequence)
FROM irr_rows()
WHERE fund_id = 1
ORDER BY valuation_date NULLS FIRST, irr_event_date NULLS FIRST, irr_row_type, irr_cashflow_amount_chf
LIMIT 10000
