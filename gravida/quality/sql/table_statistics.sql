WITH records (table_name, cells) AS (
    SELECT 'demographics', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM demographics)
    UNION ALL SELECT 'kidney_function', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM kidney_function)
    UNION ALL SELECT 'pregnancy_info', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM pregnancy_info)
    UNION ALL SELECT 'biomarkers', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM biomarkers)
),
column_values AS (
    SELECT table_name, column_name, data_type IN ('VARCHAR', 'DATE') AS is_text, cells,
           cells[column_index] AS value
    FROM duckdb_columns() LEFT JOIN records USING (table_name)
    WHERE table_name IN ('demographics', 'kidney_function', 'pregnancy_info', 'biomarkers')
)
SELECT table_name, column_name, count(cells) AS row_count,
       count(cells) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       min(if(is_text, NULL, value)::DOUBLE) AS min_number,
       max(if(is_text, NULL, value)::DOUBLE) AS max_number,
       min(value) FILTER (is_text) AS min_text, max(value) FILTER (is_text) AS max_text
FROM column_values
GROUP BY ALL
