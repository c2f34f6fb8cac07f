WITH facts AS (
  SELECT 'fact_life_general' AS table_name, company_name, date_key FROM fact_life_general
  UNION ALL SELECT 'fact_life_finance' AS table_name, company_name, date_key FROM fact_life_finance
  UNION ALL SELECT 'fact_life_business' AS table_name, company_name, date_key FROM fact_life_business
  UNION ALL SELECT 'fact_life_kpi' AS table_name, company_name, date_key FROM fact_life_kpi
  UNION ALL SELECT 'fact_nonlife_general' AS table_name, company_name, date_key FROM fact_nonlife_general
  UNION ALL SELECT 'fact_nonlife_finance' AS table_name, company_name, date_key FROM fact_nonlife_finance
  UNION ALL SELECT 'fact_nonlife_business' AS table_name, company_name, date_key FROM fact_nonlife_business
  UNION ALL SELECT 'fact_nonlife_kpi' AS table_name, company_name, date_key FROM fact_nonlife_kpi
),
dated AS (
  SELECT table_name, regexp_replace(nfc_normalize(company_name), '^\s+|\s+$', '', 'g') AS company_name,
         date_trunc('month', try_strptime(date_key, '%Y%m%d')) AS month
  FROM facts WHERE regexp_full_match(date_key, '[0-9]{8}')
),
months AS (SELECT DISTINCT * FROM dated WHERE company_name <> '' AND month IS NOT NULL),
-- every month between a company's first and last one
span AS (
  SELECT table_name, company_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
  FROM months GROUP BY table_name, company_name
),
missing AS (
  SELECT *, date_diff('month', TIMESTAMP '2000-01-01', month) - row_number() OVER (PARTITION BY table_name, company_name ORDER BY month) AS run
  FROM span ANTI JOIN months USING (table_name, company_name, month)
)
SELECT table_name, company_name, strftime(min(month), '%Y%m') AS gap_start, strftime(max(month), '%Y%m') AS gap_end,
       CAST(count(*) AS INTEGER) AS months
FROM missing GROUP BY table_name, company_name, run
