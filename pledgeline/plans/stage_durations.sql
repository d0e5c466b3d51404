-- uses: line_facts
SELECT num_ett, num_cmd, date_cre_cmd, customer_order_line_number, num_art, id_unique_contenant,
    created_at, cutoff_at, allocation_hours, payment_minutes, preparation_wait_hours,
    date_diff('minute', date_trunc('minute', cutoff_at), date_trunc('minute', datetime_expedition))
        AS cutoff_overrun_minutes
FROM line_facts
