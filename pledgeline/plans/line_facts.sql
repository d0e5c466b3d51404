-- Distinct staging rows with what each one shows by itself.
WITH lines AS (SELECT DISTINCT * FROM staging_lines),
clock_times AS (
    SELECT text, to_seconds(parts[1] * 3600 + parts[2] * 60 + parts[3]) AS since_midnight
    FROM (
        SELECT text, try_cast(string_split(text, ':') AS INT[]) AS parts
        FROM (SELECT heure_cre_cmd AS text FROM lines UNION SELECT heure_cutoff FROM lines)
        WHERE regexp_full_match(text, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    )
    WHERE parts[1] < 24 AND parts[2] < 60 AND parts[3] < 60
)
SELECT lines.*,
    md5(to_json(lines)) AS row_id,
    try_cast(regexp_extract(num_ett, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS store_number,
    date_cre_cmd + creation.since_midnight AS created_at,
    date_cutoff + cutoff.since_midnight AS cutoff_at,
    coalesce(datetime_creation_allocation, TIMESTAMP '2022-03-31 12:00:00') AS allocated_at,
    date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', allocated_at)) AS allocation_hours,
    date_diff('minute', date_trunc('minute', date_valid_cmd), date_trunc('minute', allocated_at)) AS payment_minutes,
    date_diff(
        'hour', date_trunc('hour', datetime_generation_do), date_trunc('hour', datetime_preparation_started)
    ) AS preparation_wait_hours,
    type_reservation = 'PO (stock futur)' AS bought,
    coalesce(date_livraison_entrepot_prevu::DATE, DATE '2000-01-01') AS planned,
    coalesce(date_reception_entrepot::DATE, DATE '2099-01-01') AS received,
    cod_blocage IS NOT NULL AND coalesce(nb_jour_blocage, 0) > planned - received AS blocked,
    datetime_expedition > cutoff_at AS missed
FROM lines
LEFT JOIN clock_times creation ON creation.text = heure_cre_cmd
LEFT JOIN clock_times cutoff ON cutoff.text = heure_cutoff
