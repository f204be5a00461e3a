SELECT nav_id, m.fund_id, m.valuation_date_key, paid_chf AS mart_paid_in_chf,
    cumulative_paid_in_chf AS legacy_paid_in_chf, returned_chf AS mart_distributions_chf,
    cumulative_distributions_chf AS legacy_distributions_chf, tvpi AS mart_tvpi,
    six_places(m.nav_amount_chf + cumulative_distributions_chf, cumulative_paid_in_chf) AS legacy_tvpi
FROM positions() m JOIN dated_positions() USING (nav_id)
WHERE paid_chf <> cumulative_paid_in_chf OR returned_chf <> cumulative_distributions_chf
