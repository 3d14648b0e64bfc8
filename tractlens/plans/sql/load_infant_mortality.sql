-- County-year infant mortality: non-race rows, the most births winning per key.
WITH rows AS (
    SELECT CASE WHEN length(county_fips) < 5 THEN lpad(county_fips, 5, '0') ELSE county_fips END AS county_fips,
           CASE WHEN regexp_full_match(trim("year"), '[+-]?[0-9]+') THEN TRY_CAST(trim("year") AS INTEGER) END AS "year",
           CASE WHEN regexp_full_match(trim(live_births), '[+-]?[0-9]+') THEN TRY_CAST(trim(live_births) AS BIGINT) END AS live_births,
           CASE WHEN regexp_full_match(trim(infant_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(infant_deaths) AS BIGINT) END AS infant_deaths,
           CASE WHEN regexp_full_match(trim(imr_per_1000), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(imr_per_1000) AS DOUBLE) END AS imr_per_1000,
           CASE WHEN regexp_full_match(trim(neonatal_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(neonatal_deaths) AS BIGINT) END AS neonatal_deaths,
           CASE WHEN regexp_full_match(trim(postneonatal_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(postneonatal_deaths) AS BIGINT) END AS postneonatal_deaths
    FROM infant_mortality
    WHERE NOT coalesce(regexp_matches(county_name, '\b(Black|White|Hispanic)\b', 'i'), false)
)
SELECT county_fips, "year", live_births, infant_deaths, imr_per_1000, neonatal_deaths, postneonatal_deaths
FROM (
    SELECT *, row_number() OVER (PARTITION BY county_fips, "year"
                                 ORDER BY live_births DESC NULLS LAST, infant_deaths DESC NULLS LAST,
                                          imr_per_1000 DESC NULLS LAST) AS rn
    FROM rows WHERE "year" IS NOT NULL
)
WHERE rn = 1
