-- The rows of asset_exit_forecast without the forecast.
SELECT asset_id, DATE '2023-12-31' - date_of(entry_date_key) AS days_held,
    coalesce(date_of(exit_date_key) <= DATE '2025-12-31', false) AS exited
FROM asset_master
WHERE days_held >= 0 AND (exit_date_key IS NULL OR date_of(exit_date_key) > DATE '2023-12-31')
