WITH events AS (
    SELECT investor_id, year(date_of(commitment_date_key)) AS y, commitment_amount_chf AS promised, 0 AS flow
    FROM commitments WHERE y IS NOT NULL
    UNION ALL SELECT investor_id, year(paid_on), 0, amount_chf FROM dated_pieces()
), years AS (
    SELECT investor_id, unnest(generate_series(min(y), max(y))) AS calendar_year FROM events GROUP BY investor_id
)
SELECT investor_id, calendar_year, sum(if(y = calendar_year, promised, 0)) AS committed_chf,
    sum_paid(if(y = calendar_year, flow, 0)) AS paid_in_chf,
    sum_returned(if(y = calendar_year, flow, 0)) AS distributions_chf,
    sum(promised) - sum_paid(flow) AS unfunded_chf, sum(flow) AS cumulative_net_chf
FROM years JOIN events USING (investor_id)
WHERE y <= calendar_year
GROUP BY ALL
