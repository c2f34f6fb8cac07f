WITH names AS (
  SELECT company_name FROM fact_life_general UNION ALL SELECT company_name FROM fact_life_finance
  UNION ALL SELECT company_name FROM fact_life_business UNION ALL SELECT company_name FROM fact_life_kpi
  UNION ALL SELECT company_name FROM fact_nonlife_general UNION ALL SELECT company_name FROM fact_nonlife_finance
  UNION ALL SELECT company_name FROM fact_nonlife_business UNION ALL SELECT company_name FROM fact_nonlife_kpi
),
c AS (SELECT regexp_replace(nfc_normalize(company_name), '^\s+|\s+$', '', 'g') AS canonical,
             company_name AS variant, count(*) AS rows
      FROM names WHERE company_name IS NOT NULL GROUP BY company_name)
SELECT canonical, variant, CAST(rows AS BIGINT) AS rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
