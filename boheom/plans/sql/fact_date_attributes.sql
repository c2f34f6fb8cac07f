WITH k AS (
  SELECT date_key FROM fact_life_general UNION SELECT date_key FROM fact_life_finance
  UNION SELECT date_key FROM fact_life_business UNION SELECT date_key FROM fact_life_kpi
  UNION SELECT date_key FROM fact_nonlife_general UNION SELECT date_key FROM fact_nonlife_finance
  UNION SELECT date_key FROM fact_nonlife_business UNION SELECT date_key FROM fact_nonlife_kpi
),
d AS (
  SELECT date_key,
         CASE WHEN regexp_full_match(date_key, '[0-9]{8}')
                   AND strftime(try_strptime(date_key, '%Y%m%d'), '%Y%m%d') = date_key
              THEN CAST(try_strptime(date_key, '%Y%m%d') AS DATE) END AS full_date
  FROM k WHERE date_key IS NOT NULL
)
SELECT date_key, full_date IS NOT NULL AS valid, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       isodow(full_date) IN (6, 7) AS is_weekend, last_day(full_date) = full_date AS is_month_end
FROM d
