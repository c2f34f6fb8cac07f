SELECT bas_ym,
       CASE WHEN regexp_full_match(bas_ym, '[0-9]{4}(0[1-9]|1[0-2])')
            THEN strftime(last_day(CAST(strptime(bas_ym || '01', '%Y%m%d') AS DATE)), '%Y%m%d') END AS date_key
FROM (SELECT DISTINCT bas_ym FROM api_pages)
