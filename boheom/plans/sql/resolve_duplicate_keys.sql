WITH s AS (
  SELECT 'fact_life_general' AS table_name, id, created_at, date_key, company_name, title, employee_type AS code FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance', id, created_at, date_key, company_name, NULL, account_code FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business', id, created_at, date_key, company_name, NULL, contract_type_code FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi', id, created_at, date_key, company_name, NULL, kpi_code FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general', id, created_at, date_key, company_name, title, employee_type FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance', id, created_at, date_key, company_name, NULL, account_code FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business', id, created_at, date_key, company_name, NULL, ins_type_code FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi', id, created_at, date_key, company_name, NULL, kpi_code FROM fact_nonlife_kpi
)
SELECT table_name, id FROM (
  SELECT table_name, id, row_number() OVER (
    PARTITION BY table_name, date_key, company_name, title, code
    ORDER BY created_at DESC NULLS LAST, id DESC) AS rn FROM s) WHERE rn = 1
