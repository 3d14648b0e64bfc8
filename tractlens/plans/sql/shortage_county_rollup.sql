-- Active shortage designations per padded county code and discipline.
WITH rows AS (
    SELECT CASE WHEN length(coalesce(common_state_county_fips_code, '')) < 5
                THEN lpad(coalesce(common_state_county_fips_code, ''), 5, '0')
                ELSE common_state_county_fips_code END AS county_fips,
           coalesce(hpsa_discipline_class, discipline_class) AS discipline,
           CASE WHEN regexp_full_match(trim(hpsa_score), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(hpsa_score) AS DOUBLE) END AS score
    FROM shortage_areas
    WHERE hpsa_status IN ('Designated', 'Proposed for Withdrawal')
)
SELECT county_fips, discipline, avg(score) AS avg_hpsa_score, max(score) AS max_hpsa_score,
       count(score) AS n_hpsa_designations, CAST(NULL AS BIGINT) AS underserved_population
FROM rows
WHERE length(county_fips) = 5 AND discipline IS NOT NULL
GROUP BY county_fips, discipline
