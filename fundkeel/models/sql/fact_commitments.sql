SELECT COLUMNS('_(id|ref)$'), commitment_date_key AS date_id, date_of(commitment_date_key) AS commitment_date,
    COLUMNS(lambda name: NOT regexp_matches(name, '_(id|ref|code|serial|key)$'))
FROM commitments
