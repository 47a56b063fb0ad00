SELECT *,
       CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d') AND raw_date >= '0001'
            THEN try_cast(raw_date AS DATE) END AS on_day,
       coalesce(strftime(on_day, '%Y') || '-Q' || quarter(on_day), 'undated') AS quarter
FROM trip_records
