SELECT 'api_pages' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM api_pages
UNION ALL SELECT 'fact_life_general', count(*) FROM fact_life_general
UNION ALL SELECT 'fact_life_finance', count(*) FROM fact_life_finance
UNION ALL SELECT 'fact_life_business', count(*) FROM fact_life_business
UNION ALL SELECT 'fact_life_kpi', count(*) FROM fact_life_kpi
UNION ALL SELECT 'fact_nonlife_general', count(*) FROM fact_nonlife_general
UNION ALL SELECT 'fact_nonlife_finance', count(*) FROM fact_nonlife_finance
UNION ALL SELECT 'fact_nonlife_business', count(*) FROM fact_nonlife_business
UNION ALL SELECT 'fact_nonlife_kpi', count(*) FROM fact_nonlife_kpi
