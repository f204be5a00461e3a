WITH ledger AS (
    SELECT nav_id, fund_id, valuation_date,
        (SELECT coalesce(sum(commitment_amount), 0) FROM commitments c
            WHERE c.fund_id = n.fund_id AND date_of(commitment_date_key) <= valuation_date) AS committed_to_date,
        (SELECT sum_paid(amount) FROM cashflows c
            WHERE c.fund_id = n.fund_id AND date_of(date_key) <= valuation_date) AS paid_in_to_date,
        unfunded_commitment
    FROM navs() n WHERE valuation_date IS NOT NULL
)
SELECT * EXCLUDE (unfunded_commitment), committed_to_date - paid_in_to_date AS computed_unfunded,
    unfunded_commitment AS reported_unfunded, reported_unfunded - computed_unfunded AS gap
FROM ledger
