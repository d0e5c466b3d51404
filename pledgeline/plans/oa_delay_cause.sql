-- uses: purchase_delays
SELECT * EXCLUDE (stores) FROM purchase_delays WHERE stores = 'web'
