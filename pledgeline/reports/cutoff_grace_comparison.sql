-- uses: classified_window
SELECT rule_no,
    list_min([
        n FOR n IN true_rules IF n NOT BETWEEN 21 AND 23 OR datetime_expedition > cutoff_at + INTERVAL 45 MINUTE
    ]) AS grace_rule_no,
    count(*) AS n_rows
FROM classified_window
GROUP BY 1, 2
