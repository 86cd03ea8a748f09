WITH p AS (SELECT DISTINCT business_id, full_address FROM businesses WHERE full_address IS NOT NULL),
m AS (SELECT *, regexp_extract(rtrim(full_address, ' '),
                   ', ([A-Z]{2}) ([0-9]{5}|[A-Z][0-9][A-Z] [0-9][A-Z][0-9])$', ['state', 'postal']) AS g FROM p)
SELECT business_id, full_address, nullif(g.state, '') AS state, nullif(g.postal, '') AS postal_code FROM m
