SELECT
    stage,
    table_name,
    if(count(finding) > 0, 'WARNING', 'ALL CLEAR') AS status,
    count(finding)::INTEGER AS n_findings,
    coalesce(string_agg(finding, ',' ORDER BY finding), '') AS findings
FROM (
    SELECT
        *,
        CASE WHEN check_name <> 'rows' AND n > 0 THEN check_name || ':' || column_name || '=' || n END
            AS finding
    FROM staged_profile
)
GROUP BY stage, table_name
