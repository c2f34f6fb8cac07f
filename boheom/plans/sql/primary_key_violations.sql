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
k AS (SELECT 'api_pages' AS table_name, CAST(page_id AS VARCHAR) AS key_value FROM api_pages
      UNION ALL SELECT table_name, CAST(id AS VARCHAR) FROM s)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS rows FROM k
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
