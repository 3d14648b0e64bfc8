-- Row count of every input table.
SELECT 'health_measures' AS table_name, count(*) AS row_count FROM health_measures
UNION ALL SELECT 'vulnerability_tracts', count(*) FROM vulnerability_tracts
UNION ALL SELECT 'vulnerability_counties', count(*) FROM vulnerability_counties
UNION ALL SELECT 'tract_shapes', count(*) FROM tract_shapes
UNION ALL SELECT 'county_shapes', count(*) FROM county_shapes
UNION ALL SELECT 'survey_estimates', count(*) FROM survey_estimates
UNION ALL SELECT 'hospitals', count(*) FROM hospitals
UNION ALL SELECT 'readmissions', count(*) FROM readmissions
UNION ALL SELECT 'timely_care', count(*) FROM timely_care
UNION ALL SELECT 'shortage_areas', count(*) FROM shortage_areas
UNION ALL SELECT 'infant_mortality', count(*) FROM infant_mortality
