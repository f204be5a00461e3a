SELECT file_id, line_no, f[1]::BIGINT AS nav_id, f[2]::BIGINT AS fund_id, f[3] AS fund_code,
    f[4]::INT AS valuation_date_serial, f[5]::BIGINT AS valuation_date_key, f[6] AS quarter_end,
    f[7]::DECIMAL(19, 2) AS nav_amount, f[8] AS currency, f[9]::DECIMAL(18, 6) AS fx_rate_to_chf,
    f[10]::DECIMAL(19, 2) AS nav_amount_chf, f[11]::DECIMAL(19, 2) AS unfunded_commitment,
    f[12]::DECIMAL(19, 2) AS unfunded_commitment_chf, f[13] AS valuation_status, f[14]::INT AS quarter_sequence
FROM (SELECT *, fields AS f FROM judged_lines() WHERE is_newest AND source_table = 'fund_navs' AND reason IS NULL)
