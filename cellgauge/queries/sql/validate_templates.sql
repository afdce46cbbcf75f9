-- uses: template_dates responder_actions
WITH first_rows AS (
    SELECT campaign, lower(trim(coalesce(campaign_short_name, ''), ' ')) AS short_name,
           upper(trim(coalesce(ordered_nth_box, ''), ' ')) AS nth_box, upper(trim(coalesce(ordered_ds, ''), ' ')) AS ds
    FROM campaign_templates WHERE row_no = 1
),
broken (campaign, rule, row_no) AS (
    SELECT campaign, 'bad_short_name', 1 FROM first_rows WHERE NOT regexp_full_match(short_name, '[a-z_][a-z0-9_]*')
    UNION ALL
    SELECT a.campaign, 'shared_short_name', 1
    FROM first_rows a JOIN first_rows b ON a.short_name = b.short_name AND a.campaign <> b.campaign
    WHERE a.short_name <> ''
    UNION ALL
    SELECT campaign, 'bad_date', 1 FROM template_dates
    WHERE day IS NULL AND (typed <> '' OR field IN ('start', 'promo_period'))
    UNION ALL
    SELECT campaign, 'end_before_start', 1 FROM template_dates e JOIN template_dates s USING (campaign)
    WHERE s.field = 'start' AND e.day < s.day
    UNION ALL
    SELECT campaign, 'bad_action', 1 FROM responder_actions WHERE form IS NULL
    UNION ALL
    SELECT campaign, 'bad_nth_box', 1 FROM first_rows
    WHERE nth_box NOT IN ('', 'FALSE') AND NOT regexp_full_match(nth_box || ',', '( *0*[1-9][0-9]* *,)+')
    UNION ALL
    SELECT campaign, 'bad_schedule', 1 FROM first_rows
    WHERE ds NOT IN ('', 'FALSE') AND NOT regexp_full_match(ds, '0*[1-9][0-9]*')
    UNION ALL
    SELECT campaign, 'missing_target', row_no FROM campaign_templates WHERE target_name IS NULL
    UNION ALL
    SELECT campaign, 'repeated_target', a.row_no
    FROM campaign_templates a JOIN campaign_templates b USING (campaign, target_name) WHERE b.row_no < a.row_no
    UNION ALL
    SELECT campaign, 'bad_test_group', row_no FROM campaign_templates
    WHERE coalesce(test_group, '') NOT IN ('Test', 'Control')
)
SELECT campaign, rule, min(row_no)::INT AS first_row_no FROM broken GROUP BY ALL
