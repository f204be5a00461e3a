WITH carried AS (
    SELECT sector, date_key // 10000 AS y, s.*,
        cumulative_invested_chf - cumulative_proceeds_chf - fair_value_chf AS loss
    FROM asset_values() s
    JOIN date_dim ON date_key % 10000 = 1231 AND valuation_date <= date_of(date_key)
    LEFT JOIN asset_master USING (asset_id)
    QUALIFY row_number() OVER (PARTITION BY asset_id, y ORDER BY valuation_date DESC, asset_snapshot_id DESC) = 1
), pools AS (
    SELECT sector, y AS calendar_year, count(*) AS asset_count, count(*) FILTER (loss > 0) AS losing_assets,
        sum(cumulative_invested_chf) AS invested_chf, sum(cumulative_proceeds_chf) AS proceeds_chf,
        sum(fair_value_chf) AS fair_value_chf, sum_returned(loss) AS losses
    FROM carried GROUP BY ALL
)
SELECT * EXCLUDE (losses), six_places(proceeds_chf + fair_value_chf, invested_chf) AS pooled_moic,
    six_places(losses, invested_chf) AS loss_ratio
FROM pools
