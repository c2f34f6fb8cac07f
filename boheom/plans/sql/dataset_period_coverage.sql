WITH s AS (
  SELECT 'fact_life_general' AS table_name, id, date_key, company_name FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance', id, date_key, company_name FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business', id, date_key, company_name FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi', id, date_key, company_name FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general', id, date_key, company_name FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance', id, date_key, company_name FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business', id, date_key, company_name FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi', id, date_key, company_name FROM fact_nonlife_kpi
),
dates AS (SELECT DISTINCT date_key FROM s WHERE date_key IS NOT NULL),
t(table_name) AS (VALUES ('fact_life_general'), ('fact_life_finance'), ('fact_life_business'), ('fact_life_kpi'),
  ('fact_nonlife_general'), ('fact_nonlife_finance'), ('fact_nonlife_business'), ('fact_nonlife_kpi')),
c AS (SELECT table_name, date_key, count(*) AS rows, count(DISTINCT company_name) AS companies
      FROM s WHERE date_key IS NOT NULL GROUP BY table_name, date_key)
SELECT t.table_name, dates.date_key, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(c.companies, 0) AS BIGINT) AS companies
FROM t CROSS JOIN dates LEFT JOIN c ON c.table_name = t.table_name AND c.date_key = dates.date_key
