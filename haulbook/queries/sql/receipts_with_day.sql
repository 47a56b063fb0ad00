SELECT *,
       CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d') AND purchase_date >= '0001'
            THEN try_cast(purchase_date AS DATE) END AS on_day,
       coalesce(strftime(on_day, '%Y') || '-Q' || quarter(on_day), 'undated') AS quarter
FROM fuel_receipts
