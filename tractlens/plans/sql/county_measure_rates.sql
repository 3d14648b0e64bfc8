-- Population-weighted rate of every measure per county and year.
WITH fact AS ({measure_fact}),
pop AS (
    SELECT fips, CASE WHEN v IS NULL OR v = -999 OR v <= -100000 THEN NULL ELSE CAST(trunc(v) AS BIGINT) END AS p
    FROM (
        SELECT fips, CASE WHEN regexp_full_match(trim(e_totpop), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(trim(e_totpop) AS DOUBLE) END AS v,
               row_number() OVER (PARTITION BY fips ORDER BY file_row_number) AS rn
        FROM vulnerability_tracts
    ) WHERE rn = 1
),
geo AS (
    SELECT geoid AS tract_fips, statefp || countyfp AS county_fips, pop.p AS gpop
    FROM tract_shapes LEFT JOIN pop ON pop.fips = tract_shapes.geoid
)
SELECT county_fips, measure_id, "year", count(*) AS tracts, sum(gpop) AS population,
       sum(data_value * gpop) / nullif(sum(gpop), 0) AS weighted_rate,
       avg(data_value) AS simple_mean
FROM fact JOIN geo USING (tract_fips)
GROUP BY county_fips, measure_id, "year"
