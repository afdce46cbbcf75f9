-- Every date field of each template's first row, as typed and as read.
SELECT campaign, field, typed,
       CASE WHEN regexp_full_match(typed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(typed, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(typed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(typed, '%m/%d/%Y')::DATE
            WHEN typed = 'current_date' AND field <> 'start' THEN DATE '2024-06-30' END AS day
FROM (
    SELECT campaign,
           unnest(['start', 'promo_period', 'post_promo_period', 'long_term']) AS field,
           trim(unnest([start_date, promo_period_end_date, post_promo_period_end_date, long_term_end_date]), ' ')
                      AS typed
    FROM campaign_templates
    WHERE row_no = 1
)
