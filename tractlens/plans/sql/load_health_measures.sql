-- Typed measure fact: counted feed rows, earliest release then smallest line number per key.
WITH typed AS (
    SELECT locationid AS tract_fips,
           measureid AS measure_id,
           CASE WHEN "year" IS NULL THEN TRY_CAST(release AS INTEGER) - 2
                WHEN regexp_full_match(trim("year"), '[+-]?[0-9]+')
                THEN TRY_CAST(trim("year") AS INTEGER) END AS "year",
           CASE WHEN regexp_full_match(trim(data_value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(data_value) AS DOUBLE) END AS data_value,
           CASE WHEN regexp_full_match(trim(low_confidence_limit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(low_confidence_limit) AS DOUBLE) END AS low_ci,
           CASE WHEN regexp_full_match(trim(high_confidence_limit), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(high_confidence_limit) AS DOUBLE) END AS high_ci,
           CASE WHEN regexp_full_match(trim(totalpopulation), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trunc(TRY_CAST(trim(totalpopulation) AS DOUBLE)) AS BIGINT) END AS total_population,
           TRY_CAST(release AS INTEGER) AS release,
           line_no
    FROM health_measures
    WHERE measureid IS NOT NULL
), counted AS (
    SELECT * FROM typed
    WHERE data_value IS NOT NULL AND "year" IS NOT NULL
      AND tract_fips IN (SELECT geoid FROM tract_shapes)
)
SELECT tract_fips, measure_id, "year", data_value, low_ci, high_ci, total_population, release
FROM (
    SELECT *, row_number() OVER (PARTITION BY tract_fips, measure_id, "year"
                                 ORDER BY release, line_no, data_value, low_ci, high_ci,
                                          total_population) AS rn
    FROM counted
)
WHERE rn = 1
