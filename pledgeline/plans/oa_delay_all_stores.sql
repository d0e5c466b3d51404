-- uses: purchase_delays
SELECT num_ett, cause_dispo_retard_oa, count(*) AS n_rows,
    min(delai_oa_cc) AS min_delay, max(delai_oa_cc) AS max_delay, sum(delai_oa_cc)::BIGINT AS total_delay
FROM purchase_delays
WHERE stores = 'all'
GROUP BY ALL
