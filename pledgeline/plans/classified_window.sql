-- uses: classified_history
FROM classified_history WHERE date_liv_initiale >= DATE '2020-11-30'
