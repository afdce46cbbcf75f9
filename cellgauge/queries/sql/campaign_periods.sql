-- uses: template_dates
SELECT e.campaign, e.field AS period_name, s.day AS start_date, e.day AS end_date, e.typed = 'current_date' AS is_open,
       strftime(s.day, '%m/%d') || ' - ' || strftime(e.day, '%m/%d') AS date_range
FROM template_dates e
JOIN template_dates s ON s.campaign = e.campaign AND s.field = 'start' AND s.day IS NOT NULL
JOIN template_dates p ON p.campaign = e.campaign AND p.field = 'promo_period' AND p.day IS NOT NULL
WHERE e.field <> 'start' AND e.day IS NOT NULL
