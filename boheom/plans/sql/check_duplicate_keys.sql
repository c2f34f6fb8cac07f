WITH s AS (
  SELECT 'fact_life_general' AS table_name, date_key, company_name, title, employee_type AS code FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance', date_key, company_name, NULL, account_code FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business', date_key, company_name, NULL, contract_type_code FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi', date_key, company_name, NULL, kpi_code FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general', date_key, company_name, title, employee_type FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance', date_key, company_name, NULL, account_code FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business', date_key, company_name, NULL, ins_type_code FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi', date_key, company_name, NULL, kpi_code FROM fact_nonlife_kpi
),
g AS (SELECT table_name FROM s GROUP BY table_name, date_key, company_name, title, code HAVING count(*) > 1),
t(table_name) AS (VALUES ('fact_life_general'), ('fact_life_finance'), ('fact_life_business'), ('fact_life_kpi'),
  ('fact_nonlife_general'), ('fact_nonlife_finance'), ('fact_nonlife_business'), ('fact_nonlife_kpi'))
SELECT t.table_name, CAST(count(g.table_name) AS BIGINT) AS duplicate_groups
FROM t LEFT JOIN g ON t.table_name = g.table_name GROUP BY t.table_name
