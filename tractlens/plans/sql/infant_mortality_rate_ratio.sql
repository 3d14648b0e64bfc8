-- Black/white infant mortality rate ratio per state for its latest year, Katz interval.
WITH race AS (
    SELECT county_name, county_fips AS state,
           CASE WHEN regexp_full_match(trim("year"), '[+-]?[0-9]+') THEN TRY_CAST(trim("year") AS INTEGER) END AS "year",
           CASE WHEN regexp_full_match(trim(live_births), '[+-]?[0-9]+') THEN TRY_CAST(trim(live_births) AS BIGINT) END AS n,
           CASE WHEN regexp_full_match(trim(infant_deaths), '[+-]?[0-9]+') THEN TRY_CAST(trim(infant_deaths) AS BIGINT) END AS d,
           CASE WHEN regexp_full_match(trim(imr_per_1000), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(imr_per_1000) AS DOUBLE) END AS imr
    FROM infant_mortality
    WHERE coalesce(regexp_matches(county_name, '\b(Black|White|Hispanic)\b', 'i'), false)
), latest AS (
    SELECT state, max("year") AS "year" FROM race WHERE "year" IS NOT NULL GROUP BY state
), g AS (
    SELECT r.state, r."year",
           max(d) FILTER (WHERE lower(county_name) LIKE '%black race%') AS db,
           max(n) FILTER (WHERE lower(county_name) LIKE '%black race%') AS nb,
           max(imr) FILTER (WHERE lower(county_name) LIKE '%black race%') AS imr_black,
           max(d) FILTER (WHERE lower(county_name) LIKE '%white race%') AS dw,
           max(n) FILTER (WHERE lower(county_name) LIKE '%white race%') AS nw,
           max(imr) FILTER (WHERE lower(county_name) LIKE '%white race%') AS imr_white
    FROM race r JOIN latest l ON r.state = l.state AND r."year" = l."year"
    GROUP BY r.state, r."year"
), ok AS (
    SELECT *, (db > 0 AND nb > 0 AND dw > 0 AND nw > 0 AND imr_black > 0 AND imr_white > 0) AS valid,
           sqrt(1.0 / db - 1.0 / nb + 1.0 / dw - 1.0 / nw) AS se
    FROM g
)
SELECT state, "year", imr_black, imr_white,
       CASE WHEN valid THEN CAST(round(CAST(CAST(imr_black / imr_white AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS rate_ratio,
       CASE WHEN valid THEN CAST(round(CAST(CAST(exp(ln(imr_black / imr_white) - 1.96 * se) AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS ci_lower_95,
       CASE WHEN valid THEN CAST(round(CAST(CAST(exp(ln(imr_black / imr_white) + 1.96 * se) AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS ci_upper_95,
       CASE WHEN valid THEN CAST(round(CAST(CAST(se AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS se_log_ratio
FROM ok
