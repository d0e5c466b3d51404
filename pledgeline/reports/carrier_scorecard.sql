-- uses: calendar_days
WITH containers AS (
    SELECT nom_transporteur_agg, min(datetime_expedition) AS shipped, max(datetime_livraison) AS arrived,
        bool_or(retard_non_annule > 0) AS late, bool_or(top_cause_tpt_avarie = 1) AS damaged
    FROM staging_lines
    WHERE id_unique_contenant IS NOT NULL AND datetime_expedition IS NOT NULL
    GROUP BY id_unique_contenant, nom_transporteur_agg
), months AS (
    SELECT nom_transporteur_agg, date_trunc('month', shipped)::DATE AS ship_month, count(*) AS n_containers,
        count(*) FILTER (late) AS late_containers, count(*) FILTER (damaged) AS damaged_containers,
        list_sort(list(arrival.open_before - departure.open_before) FILTER (arrived >= shipped)) AS transits
    FROM containers
    LEFT JOIN calendar_days departure ON departure.day = shipped::DATE
    LEFT JOIN calendar_days arrival ON arrival.day = arrived::DATE
    GROUP BY 1, 2
)
SELECT * EXCLUDE (transits),
    transits[(len(transits) + 1) // 2] AS median_transit, transits[(9 * len(transits) + 9) // 10] AS p90_transit
FROM months
