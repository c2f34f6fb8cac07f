WITH n AS (
  SELECT 'fact_life_general' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS null_count FROM fact_life_general
  UNION ALL SELECT 'fact_life_general', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_life_general
  UNION ALL SELECT 'fact_life_general', 'employee_type', count(*) FILTER (WHERE employee_type IS NULL) FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_life_finance
  UNION ALL SELECT 'fact_life_finance', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_life_finance
  UNION ALL SELECT 'fact_life_finance', 'account_code', count(*) FILTER (WHERE account_code IS NULL) FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_life_business
  UNION ALL SELECT 'fact_life_business', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_life_business
  UNION ALL SELECT 'fact_life_business', 'contract_type_code', count(*) FILTER (WHERE contract_type_code IS NULL) FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_life_kpi
  UNION ALL SELECT 'fact_life_kpi', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_life_kpi
  UNION ALL SELECT 'fact_life_kpi', 'kpi_code', count(*) FILTER (WHERE kpi_code IS NULL) FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_general', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_general', 'employee_type', count(*) FILTER (WHERE employee_type IS NULL) FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_finance', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_finance', 'account_code', count(*) FILTER (WHERE account_code IS NULL) FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_business', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_business', 'ins_type_code', count(*) FILTER (WHERE ins_type_code IS NULL) FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_nonlife_kpi
  UNION ALL SELECT 'fact_nonlife_kpi', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM fact_nonlife_kpi
  UNION ALL SELECT 'fact_nonlife_kpi', 'kpi_code', count(*) FILTER (WHERE kpi_code IS NULL) FROM fact_nonlife_kpi
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM n
