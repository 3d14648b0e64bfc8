-- Count, mean, sample standard deviation, extremes and quartiles per measure and year.
WITH fact AS ({measure_fact})
SELECT measure_id, "year", count(data_value) AS n, avg(data_value) AS mean,
       stddev_samp(data_value) AS stddev, min(data_value) AS "min",
       quantile_cont(data_value, 0.25) AS p25, quantile_cont(data_value, 0.5) AS p50,
       quantile_cont(data_value, 0.75) AS p75, max(data_value) AS "max"
FROM fact
GROUP BY measure_id, "year"
