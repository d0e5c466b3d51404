-- Distinct customer-order cadences with a flag for each weekday.
SELECT DISTINCT *,
    (coalesce(heure_liv__lundi, 0) <> 0)::INT AS cadence_lundi,
    (coalesce(heure_liv__mardi___, 0) <> 0)::INT AS cadence_mardi,
    (coalesce(heure_liv__mercredi, 0) <> 0)::INT AS cadence_mercredi,
    (coalesce(heure_liv__jeudi, 0) <> 0)::INT AS cadence_jeudi,
    (coalesce(heure_liv__vendredi, 0) <> 0)::INT AS cadence_vendredi,
    list_sum([cadence_lundi, cadence_mardi, cadence_mercredi, cadence_jeudi, cadence_vendredi])::INT
        AS nb_cadence_semaine
FROM supplier_cadence
WHERE type_flux = 'CC'
