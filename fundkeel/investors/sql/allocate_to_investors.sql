WITH takers AS (
    SELECT cashflow_id, investor_id, f.fund_id, paid_on, amount AS native, amount_chf AS francs,
        sum(commitment_amount) AS stake
    FROM (SELECT DISTINCT * FROM dated_flows()) f
    JOIN commitments c ON c.fund_id = f.fund_id AND date_of(commitment_date_key) <= paid_on
    GROUP BY ALL HAVING stake > 0
), shared AS (
    SELECT *, sum(stake) OVER (PARTITION BY cashflow_id) AS all_stakes,
        row_number() OVER (PARTITION BY cashflow_id ORDER BY stake DESC, investor_id) = 1 AS is_largest
    FROM takers
), pieces AS (
    SELECT *, pro_rata(native, stake, all_stakes) AS piece, pro_rata(francs, stake, all_stakes) AS piece_chf FROM shared
)
SELECT cashflow_id, investor_id, fund_id, paid_on AS cashflow_date,
    (whole_quotient(in_cents(stake) * 10000000000, in_cents(all_stakes))::DECIMAL(20, 0) * 0.0000000001)
        ::DECIMAL(18, 10) AS commitment_share,
    piece + if(is_largest, native - sum(piece) OVER flow, 0) AS amount,
    piece_chf + if(is_largest, francs - sum(piece_chf) OVER flow, 0) AS amount_chf,
    if(is_largest, native - sum(piece) OVER flow, 0) AS residual
FROM pieces
WINDOW flow AS (PARTITION BY cashflow_id)
