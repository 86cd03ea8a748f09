SELECT business_id, full_address, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
  FROM businesses) WHERE rn = 1
