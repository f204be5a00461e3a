-- DuckDB macros for the statements in the sql folders. Those state each query's result in the plainest way,
-- with range joins and whole-group windows, and the tests hold the Spark jobs to them.

CREATE MACRO date_of(yyyymmdd) AS
    CASE WHEN yyyymmdd BETWEEN 10000000 AND 99999999 THEN try_strptime(yyyymmdd::VARCHAR, '%Y%m%d')::DATE END;

CREATE MACRO quarter_of(any_day) AS year(any_day) * 4 + quarter(any_day);

CREATE MACRO sum_paid(signed) AS coalesce(-sum(signed) FILTER (signed < 0), 0);

CREATE MACRO sum_returned(signed) AS coalesce(sum(signed) FILTER (signed > 0), 0);

-- DuckDB divides decimals in floating point, so exact quotients go through integers.
CREATE MACRO in_cents(money) AS (money::DECIMAL(36, 2) * 100)::HUGEINT;

CREATE MACRO whole_quotient(dividend, divisor) AS
    sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // nullif(2 * abs(divisor), 0));

CREATE MACRO six_places(part, base) AS
    (whole_quotient(in_cents(part) * 1000000, in_cents(base))::DECIMAL(31, 0) * 0.000001)::DECIMAL(38, 6);

CREATE MACRO from_cents(cents) AS (cents::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2);

CREATE MACRO pro_rata(figure, part, base) AS
    from_cents(whole_quotient(in_cents(figure) * in_cents(part), in_cents(base)));

CREATE MACRO at_rate(francs, price) AS
    from_cents(whole_quotient(in_cents(francs) * 1000000, (price::DECIMAL(30, 6) * 1000000)::HUGEINT));

CREATE MACRO chf_rates() AS TABLE
    SELECT upper(trim(from_currency, ' ')) AS code, date_of(date_key) AS rate_date, fx_rate
    FROM fx_rates
    WHERE upper(trim(to_currency, ' ')) = 'CHF' AND fx_rate > 0 AND rate_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, rate_date ORDER BY fx_rate_id DESC) = 1;

CREATE MACRO dated_flows() AS TABLE
    SELECT *, date_of(date_key) AS paid_on FROM cashflows WHERE paid_on IS NOT NULL;

CREATE MACRO dated_pieces() AS TABLE
    SELECT *, date_of(date_key) AS paid_on FROM investor_cashflows WHERE paid_on IS NOT NULL;

-- is_current marks the last booking of a day, is_latest that of a fund's last day.
CREATE MACRO navs() AS TABLE
    SELECT *, date_of(valuation_date_key) AS valuation_date,
        valuation_date IS NOT NULL
            AND nav_id = max(nav_id) OVER (PARTITION BY fund_id, valuation_date_key) AS is_current,
        valuation_date IS NOT NULL
            AND row_number() OVER (PARTITION BY fund_id ORDER BY valuation_date DESC NULLS LAST, nav_id DESC) = 1
            AS is_latest
    FROM fund_navs;

CREATE MACRO asset_values() AS TABLE
    SELECT DISTINCT *, date_of(valuation_date_key) AS valuation_date
    FROM asset_snapshots WHERE valuation_date IS NOT NULL;

-- Every valuation with the flows whose key is not greater than its own.
CREATE MACRO positions() AS TABLE
    SELECT *, six_places(returned_chf, paid_chf) AS dpi, six_places(nav_amount_chf, paid_chf) AS rvpi,
        six_places(nav_amount_chf + returned_chf, paid_chf) AS tvpi,
        paid_chf > 0 AND nav_amount_chf + returned_chf >= paid_chf AS is_even
    FROM (
        SELECT n.*, sum_paid(c.amount) AS paid, sum_returned(c.amount) AS returned,
            sum_paid(c.amount_chf) AS paid_chf, sum_returned(c.amount_chf) AS returned_chf
        FROM navs() n LEFT JOIN cashflows c ON c.fund_id = n.fund_id AND c.date_key <= n.valuation_date_key
        GROUP BY ALL
    );

-- Every valuation with its fund's descriptors and the flows whose date is not later than its own.
CREATE MACRO dated_positions() AS TABLE
    SELECT n.nav_id, n.fund_id, n.fund_code, n.valuation_date_key, n.valuation_date, n.quarter_end,
        n.quarter_sequence, f.fund_name, f.vintage_year, f.strategy, f.sub_strategy, f.geography, f.manager,
        f.status AS fund_status, n.currency, f.fund_size, n.nav_amount, n.unfunded_commitment,
        sum_paid(c.amount) AS cumulative_paid_in, sum_returned(c.amount) AS cumulative_distributions,
        coalesce(sum(c.amount), 0) AS cumulative_net_cashflow,
        f.fund_size_chf_final_close, n.fx_rate_to_chf, n.nav_amount_chf, n.unfunded_commitment_chf,
        sum_paid(c.amount_chf) AS cumulative_paid_in_chf, sum_returned(c.amount_chf) AS cumulative_distributions_chf,
        coalesce(sum(c.amount_chf), 0) AS cumulative_net_cashflow_chf, n.valuation_status
    FROM navs() n
    LEFT JOIN funds f ON f.fund_id = n.fund_id
    LEFT JOIN dated_flows() c ON c.fund_id = n.fund_id AND c.paid_on <= n.valuation_date
    GROUP BY ALL;

CREATE MACRO irr_rows() AS TABLE
    SELECT nav_id, fund_id, fund_name, vintage_year, valuation_date, quarter_sequence, series.* EXCLUDE (nav_id)
    FROM (
        SELECT nav_id, paid_on, amount_chf, 'ACTUAL_CASHFLOW'
        FROM navs() JOIN dated_flows() USING (fund_id) WHERE paid_on <= valuation_date
        UNION ALL
        SELECT nav_id, valuation_date, nav_amount_chf, 'TERMINAL_NAV' FROM navs()
    ) series(nav_id, irr_event_date, irr_cashflow_amount_chf, irr_row_type)
    JOIN navs() USING (nav_id)
    LEFT JOIN funds USING (fund_id);

CREATE MACRO stakes() AS TABLE
    SELECT fund_id, investor_id, sum(commitment_amount) AS stake, sum(stake) OVER (PARTITION BY fund_id) AS all_stakes
    FROM commitments GROUP BY fund_id, investor_id HAVING stake > 0;

CREATE MACRO raw_columns() AS TABLE
    SELECT table_name, column_name, ordinal_position, data_type, NOT CASE table_name
        WHEN 'funds' THEN ordinal_position IN (6, 7, 8) OR ordinal_position >= 25
        WHEN 'investors' THEN ordinal_position >= 4
        WHEN 'commitments' THEN ordinal_position >= 14
        WHEN 'cashflows' THEN ordinal_position IN (5, 6) OR ordinal_position >= 19
        WHEN 'fund_navs' THEN ordinal_position IN (6, 13, 14)
        WHEN 'asset_master' THEN ordinal_position BETWEEN 6 AND 11 OR ordinal_position >= 18
        WHEN 'asset_snapshots' THEN ordinal_position IN (8, 9)
        WHEN 'fx_rates' THEN ordinal_position IN (6, 11)
        WHEN 'investor_cashflows' THEN ordinal_position >= 18
        WHEN 'date_dim' THEN false
    END AS required
    FROM information_schema.columns WHERE required IS NOT NULL;

-- Every data line of a delivered table, with its unquoted fields and its first fault.
CREATE MACRO judged_lines() AS TABLE
    WITH split AS (
        SELECT l.*, f.source_table, f.is_newest,
            regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') AS well_quoted,
            [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
        FROM extract_lines l
        JOIN (SELECT *, file_id = max(file_id) OVER (PARTITION BY file_name) AS is_newest FROM extract_files) f
            USING (file_id)
        WHERE line_no <> 1 AND source_table IN ('funds', 'investors', 'commitments', 'cashflows', 'fund_navs')
    ), cells AS (
        SELECT file_id, line_no, column_name, ordinal_position, fields[ordinal_position] AS cell,
            required AND cell IS NULL AS is_missing,
            data_type <> 'VARCHAR' AND NOT CASE data_type
                WHEN 'BIGINT' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
                WHEN 'INTEGER' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL
                WHEN 'DECIMAL(19,2)' THEN regexp_full_match(cell, '-?0*[0-9]{1,17}(\.[0-9]{1,2}0*)?')
                WHEN 'DECIMAL(18,6)' THEN regexp_full_match(cell, '-?0*[0-9]{1,12}(\.[0-9]{1,6}0*)?')
                WHEN 'DECIMAL(18,10)' THEN regexp_full_match(cell, '-?0*[0-9]{1,8}(\.[0-9]{1,10}0*)?')
                WHEN 'DECIMAL(10,6)' THEN regexp_full_match(cell, '-?0*[0-9]{1,4}(\.[0-9]{1,6}0*)?')
            END AND cell IS NOT NULL AS is_bad
        FROM split JOIN raw_columns() ON table_name = source_table
    ), faults AS (
        SELECT file_id, line_no, count(*) AS width,
            arg_min(column_name, ordinal_position) FILTER (is_missing) AS missing,
            arg_min(column_name, ordinal_position) FILTER (is_bad) AS bad
        FROM cells GROUP BY ALL
    )
    SELECT split.*,
        CASE WHEN NOT well_quoted OR len(fields) <> width THEN 'MALFORMED'
             WHEN missing IS NOT NULL THEN 'MISSING_VALUE'
             WHEN bad IS NOT NULL THEN 'BAD_NUMBER' END AS reason,
        CASE WHEN reason <> 'MALFORMED' THEN coalesce(missing, bad) END AS column_name
    FROM split JOIN faults USING (file_id, line_no);

CREATE MACRO raw_cells() AS TABLE
    WITH cells AS (
        SELECT 'funds' AS table_name, list_value(*COLUMNS(*)) AS line FROM (SELECT COLUMNS(*)::VARCHAR FROM funds)
        UNION ALL SELECT 'investors', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM investors)
        UNION ALL SELECT 'commitments', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM commitments)
        UNION ALL SELECT 'cashflows', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM cashflows)
        UNION ALL SELECT 'fund_navs', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM fund_navs)
        UNION ALL SELECT 'date_dim', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM date_dim)
        UNION ALL SELECT 'asset_master', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM asset_master)
        UNION ALL SELECT 'fx_rates', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::VARCHAR FROM fx_rates)
        UNION ALL SELECT 'asset_snapshots', list_value(*COLUMNS(*))
            FROM (SELECT COLUMNS(*)::VARCHAR FROM asset_snapshots)
        UNION ALL SELECT 'investor_cashflows', list_value(*COLUMNS(*))
            FROM (SELECT COLUMNS(*)::VARCHAR FROM investor_cashflows)
    )
    SELECT c.*, v.ordinal_position IS NOT NULL AS is_row, cell
    FROM raw_columns() c
    LEFT JOIN (SELECT table_name, unnest(line) AS cell, generate_subscripts(line, 1) AS ordinal_position FROM cells) v
        USING (table_name, ordinal_position);

CREATE MACRO raw_totals() AS TABLE
    SELECT table_name, count(*) FILTER (is_row AND ordinal_position = 1) AS row_count,
        count(*) FILTER (is_row AND cell IS NULL) AS null_cells,
        coalesce(sum(length(cell)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS text_chars,
        coalesce(sum(CASE WHEN data_type LIKE 'DECIMAL%' THEN cell::DECIMAL(38, 10) END), 0) AS decimal_total
    FROM raw_cells() GROUP BY table_name;
