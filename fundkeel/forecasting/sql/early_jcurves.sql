-- The curves that jcurve_shape_clusters groups.
SELECT fund_id, sum(if(age <= 0, amount_chf, 0)) / size AS curve_0, sum(if(age <= 1, amount_chf, 0)) / size AS curve_1,
    sum(if(age <= 2, amount_chf, 0)) / size AS curve_2, sum(if(age <= 3, amount_chf, 0)) / size AS curve_3,
    sum(if(age <= 4, amount_chf, 0)) / size AS curve_4, sum(if(age <= 5, amount_chf, 0)) / size AS curve_5
FROM (
    SELECT fund_id, fund_size_chf_final_close AS size, year(paid_on) - vintage_year AS age, amount_chf
    FROM funds LEFT JOIN dated_flows() USING (fund_id)
    WHERE vintage_year <= 2020 AND size > 0
)
GROUP BY fund_id, size
