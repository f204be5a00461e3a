SELECT fund_id, count(*) AS snapshots, count(*) FILTER (paid_chf > 0) AS checked_snapshots,
    count(*) FILTER (gap > 0) AS inexact_snapshots, count(*) FILTER (gap > 0.000001) AS violations, max(gap) AS max_gap
FROM (SELECT *, abs(tvpi - dpi - rvpi) AS gap FROM positions())
GROUP BY fund_id
