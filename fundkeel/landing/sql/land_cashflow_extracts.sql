SELECT file_id, line_no, f[1]::BIGINT AS cashflow_id, f[2] AS cashflow_ref, f[3]::BIGINT AS fund_id, f[4] AS fund_code,
    f[5]::BIGINT AS asset_id, f[6] AS asset_code, f[7]::INT AS date_serial, f[8]::BIGINT AS date_key,
    f[9]::INT AS notice_date_serial, f[10]::BIGINT AS notice_date_key,
    f[11]::INT AS due_date_serial, f[12]::BIGINT AS due_date_key, f[13] AS cashflow_type, f[14] AS cashflow_category,
    f[15]::DECIMAL(19, 2) AS amount, f[16] AS currency, f[17]::DECIMAL(18, 6) AS fx_rate_to_chf,
    f[18]::DECIMAL(19, 2) AS amount_chf, f[19] AS quarter_label, f[20] AS status, f[21] AS batch_id
FROM (SELECT *, fields AS f FROM judged_lines() WHERE is_newest AND source_table = 'cashflows' AND reason IS NULL)
