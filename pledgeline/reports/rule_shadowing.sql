-- uses: classified_window, rule_labels
WITH outcomes AS (
    SELECT rule_no AS winner, unnest(true_rules) AS holding FROM classified_window
), hiders AS (
    SELECT DISTINCT ON (holding) holding AS rule_no, winner AS hidden_by, count(*) AS n_rows
    FROM outcomes
    WHERE winner <> holding
    GROUP BY holding, winner
    ORDER BY n_rows DESC, winner
)
SELECT rule_no,
    (SELECT count(*) FROM outcomes WHERE holding = rule_no) AS n_true,
    (SELECT count(*) FROM outcomes WHERE holding = rule_no AND winner = rule_no) AS n_won,
    hidden_by, coalesce(n_rows, 0) AS n_hidden_by
FROM rule_labels LEFT JOIN hiders USING (rule_no)
