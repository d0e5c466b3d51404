-- uses: first_reservation_all_stores
SELECT * EXCLUDE (store_text) FROM first_reservation_all_stores WHERE store_text = '380'
