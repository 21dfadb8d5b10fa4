-- uses: validate_required_fields
WITH checked AS (FROM validate_required_fields JOIN work_items USING (message_seq)),
commonest AS (
    SELECT run_id, campaign_id, list(text ORDER BY times DESC, text)[:3] AS top_errors
    FROM (
        SELECT *, count(*) AS times FROM (SELECT run_id, campaign_id, unnest(errors) AS text FROM checked) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT run_id, campaign_id, count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count,
    coalesce(any_value(top_errors), []) AS top_errors
FROM checked LEFT JOIN commonest USING (run_id, campaign_id)
GROUP BY run_id, campaign_id
