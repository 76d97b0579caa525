SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY listing_id DESC) = 1
