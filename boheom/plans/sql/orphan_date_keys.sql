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
cal AS (SELECT strftime(d, '%Y%m%d') AS date_key FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) r(d))
SELECT table_name, date_key, CAST(count(*) AS BIGINT) AS rows FROM s
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM cal)
GROUP BY table_name, date_key
