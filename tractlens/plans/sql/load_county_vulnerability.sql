-- Typed county vulnerability: sentinels and codes at or below -100000 become null.
SELECT fips AS county_fips, st_abbr, county,
       CASE WHEN v1 IS NULL OR v1 = -999 OR v1 <= -100000 THEN NULL ELSE v1 END AS rpl_themes,
       CASE WHEN v2 IS NULL OR v2 = -999 OR v2 <= -100000 THEN NULL ELSE v2 END AS pct_uninsured
FROM (
    SELECT fips, st_abbr, county,
           CASE WHEN regexp_full_match(trim(rpl_themes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(rpl_themes) AS DOUBLE) END AS v1,
           CASE WHEN regexp_full_match(trim(ep_uninsur), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(ep_uninsur) AS DOUBLE) END AS v2,
           row_number() OVER (PARTITION BY fips ORDER BY file_row_number) AS rn
    FROM vulnerability_counties
)
WHERE rn = 1
