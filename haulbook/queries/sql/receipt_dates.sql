WITH texts AS (
    SELECT text_id, regexp_replace(
        regexp_replace(lower(raw_date), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' \d\d?:\d\d(:\d\d)?( am| pm)?$', ''
    ) AS text
    FROM receipt_texts
), days AS (
    SELECT text_id, regexp_replace(text, '^(\d\d?/\d\d?)/(\d\d)$', '\1/20\2') AS text FROM texts
)
SELECT text_id, strftime(CASE
    WHEN contains(text, '0000') THEN NULL
    WHEN regexp_full_match(text, '\d{4}[-/]\d\d?[-/]\d\d?') THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d'])
    WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, ['%m/%d/%Y', '%d/%m/%Y'])
    WHEN regexp_full_match(text, '[a-z]+ \d\d?, \d{4}') THEN try_strptime(text, ['%b %d, %Y', '%B %d, %Y'])
    WHEN regexp_full_match(text, '\d\d?-[a-z]+-\d{4}') THEN try_strptime(text, ['%d-%b-%Y', '%d-%B-%Y'])
END, '%Y-%m-%d') AS purchase_date
FROM days
