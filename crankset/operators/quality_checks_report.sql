-- Uniqueness, null and relationship findings on the raw tables in one shape.
WITH uniq AS ($check_unique),
nulls AS ($check_not_null),
rel AS ($check_relationship),
findings AS (
    SELECT 'unique' AS check_kind, table_name || '(' || key_columns || ')' AS subject,
           surplus_rows AS failing_rows FROM uniq
    UNION ALL
    SELECT 'not_null', table_name || '.' || column_name, null_count FROM nulls
    UNION ALL
    SELECT 'relationship', child_table || '.' || child_column || '->' || parent_table || '.' || parent_column,
           unmatched + ambiguous FROM rel
)
SELECT check_kind, subject, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM findings
