SELECT page_id, strftime(date_trunc('month', fetched_at) - INTERVAL 2 MONTH, '%Y%m') AS default_bas_ym,
       coalesce(bas_ym = strftime(date_trunc('month', fetched_at) - INTERVAL 2 MONTH, '%Y%m'), false) AS matches
FROM api_pages
