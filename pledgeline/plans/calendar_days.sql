-- Every date from 1950 to 2109, whether it is a business day, and how many business days precede it.
SELECT day, open, (sum(open::INT) OVER (ORDER BY day) - open::INT)::BIGINT AS open_before
FROM (
    SELECT moment::DATE AS day,
        isodow(moment) <= 5 AND NOT EXISTS (FROM public_holidays WHERE jour_ferie = moment::DATE) AS open
    FROM range(TIMESTAMP '1950-01-01', TIMESTAMP '2110-01-01', INTERVAL 1 DAY) AS dates(moment)
)
