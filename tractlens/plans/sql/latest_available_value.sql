-- Per tract and measure, the value of that pair's latest year.
WITH fact AS ({measure_fact})
SELECT tract_fips, measure_id, max("year") AS "year", arg_max(data_value, "year") AS data_value
FROM fact
GROUP BY tract_fips, measure_id
