SELECT DISTINCT business_id FROM businesses WHERE contains(full_address, 'Palo Alto')
