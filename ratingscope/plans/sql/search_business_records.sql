SELECT business_id FROM businesses
WHERE contains(coalesce(business_id, '') || '^' || coalesce(full_address, '') || '^' || coalesce(categories, ''),
               'Stanford')
