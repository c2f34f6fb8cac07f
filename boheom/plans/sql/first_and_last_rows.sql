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
r AS (SELECT table_name, id, date_key,
        row_number() OVER (PARTITION BY table_name ORDER BY date_key ASC, id ASC) AS f,
        row_number() OVER (PARTITION BY table_name ORDER BY date_key DESC, id DESC) AS l
      FROM s WHERE date_key IS NOT NULL)
SELECT table_name, 'first' AS side, CAST(f AS INTEGER) AS rank, id, date_key FROM r WHERE f <= 5
UNION ALL
SELECT table_name, 'last', CAST(l AS INTEGER), id, date_key FROM r WHERE l <= 5
