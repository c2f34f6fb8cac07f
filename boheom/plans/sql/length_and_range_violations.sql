WITH cells AS (
  SELECT 'fact_life_general' AS table_name, id, 'company_name' AS column_name, company_name AS v, 100 AS lim FROM fact_life_general
  UNION ALL SELECT 'fact_life_general', id, 'title', title, 200 FROM fact_life_general
  UNION ALL SELECT 'fact_life_general', id, 'employee_type', employee_type, 50 FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance', id, 'company_name', company_name, 100 FROM fact_life_finance
  UNION ALL SELECT 'fact_life_finance', id, 'account_code', account_code, 50 FROM fact_life_finance
  UNION ALL SELECT 'fact_life_finance', id, 'account_name', account_name, 200 FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business', id, 'company_name', company_name, 100 FROM fact_life_business
  UNION ALL SELECT 'fact_life_business', id, 'contract_type_code', contract_type_code, 50 FROM fact_life_business
  UNION ALL SELECT 'fact_life_business', id, 'contract_type_name', contract_type_name, 200 FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi', id, 'company_name', company_name, 100 FROM fact_life_kpi
  UNION ALL SELECT 'fact_life_kpi', id, 'kpi_code', kpi_code, 50 FROM fact_life_kpi
  UNION ALL SELECT 'fact_life_kpi', id, 'kpi_name', kpi_name, 200 FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general', id, 'company_name', company_name, 100 FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_general', id, 'title', title, 200 FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_general', id, 'employee_type', employee_type, 50 FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance', id, 'company_name', company_name, 100 FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_finance', id, 'account_code', account_code, 50 FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_finance', id, 'account_name', account_name, 200 FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business', id, 'company_name', company_name, 100 FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_business', id, 'ins_type_code', ins_type_code, 50 FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_business', id, 'ins_type_name', ins_type_name, 200 FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi', id, 'company_name', company_name, 100 FROM fact_nonlife_kpi
  UNION ALL SELECT 'fact_nonlife_kpi', id, 'kpi_code', kpi_code, 50 FROM fact_nonlife_kpi
  UNION ALL SELECT 'fact_nonlife_kpi', id, 'kpi_name', kpi_name, 200 FROM fact_nonlife_kpi
)
SELECT table_name, id, column_name, CAST(length(rtrim(v)) AS INTEGER) AS length
FROM cells WHERE v IS NOT NULL AND length(rtrim(v)) > lim
