-- Unweighted mean of eight measures per region and year (rounded on the decimal text of each mean).
WITH fact AS ({measure_fact}),
geo AS (
    SELECT geoid AS tract_fips,
           CASE WHEN statefp || countyfp IN ('28011','28015','28027','28033','28051','28053','28055','28083',
                                             '28107','28119','28125','28133','28135','28137','28143','28149',
                                             '28151','28163') THEN 'Delta'
                WHEN statefp || countyfp IN ('28045','28047','28059') THEN 'Gulf Coast'
                WHEN statefp || countyfp IN ('28049','28089','28121') THEN 'Jackson Metro'
                WHEN statefp || countyfp IN ('28035','28073','28067','28111','28031') THEN 'Pine Belt'
                ELSE 'Other' END AS region
    FROM tract_shapes
)
SELECT region, "year",
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'DIABETES') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS diabetes,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'BPHIGH') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS bphigh,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'OBESITY') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS obesity,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'CSMOKING') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS csmoking,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'DEPRESSION') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS depression,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'MHLTH') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mhlth,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'ACCESS2') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS access2,
       CAST(round(CAST(CAST(avg(data_value) FILTER (WHERE measure_id = 'CHECKUP') AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS checkup
FROM fact JOIN geo USING (tract_fips)
WHERE measure_id IN ('DIABETES','BPHIGH','OBESITY','CSMOKING','DEPRESSION','MHLTH','ACCESS2','CHECKUP')
GROUP BY region, "year"
