-- uses: family_verdicts
SELECT * EXCLUDE (rule_family) FROM family_verdicts WHERE rule_family = 'sales_it'
