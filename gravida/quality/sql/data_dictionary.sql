WITH records (table_name, cells) AS (
    SELECT 'demographics', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM demographics)
    UNION ALL SELECT 'body_compositions', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM body_compositions)
    UNION ALL SELECT 'biomarkers', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM biomarkers)
    UNION ALL SELECT 'glucose_tests', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM glucose_tests)
    UNION ALL SELECT 'documentation_track', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM documentation_track)
    UNION ALL SELECT 'pregnancy_info', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM pregnancy_info)
    UNION ALL SELECT 'kidney_function', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM kidney_function)
    UNION ALL SELECT 'vital_signs', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM vital_signs)
    UNION ALL SELECT 'maternal_health_info', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM maternal_health_info)
    UNION ALL SELECT 'infant_outcomes', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM infant_outcomes)
    UNION ALL SELECT 'screening', [*COLUMNS(*)]
              FROM (SELECT COLUMNS(*)::VARCHAR FROM screening)
),
names (table_name) AS (
    SELECT unnest(['demographics', 'body_compositions', 'biomarkers', 'glucose_tests',
                   'documentation_track', 'pregnancy_info', 'kidney_function', 'vital_signs',
                   'maternal_health_info', 'infant_outcomes', 'screening'])
),
columns AS (
    SELECT table_name, column_index,
           column_name || ': ' || CASE data_type WHEN 'INTEGER' THEN 'int'
                                                 WHEN 'VARCHAR' THEN 'string'
                                                 ELSE lower(data_type) END AS entry
    FROM names JOIN duckdb_columns() USING (table_name)
),
listings AS (
    SELECT table_name, count(*)::INT AS total_columns,
           concat('{', string_agg(entry, ', ' ORDER BY column_index), '}') AS columns_with_datatypes
    FROM columns
    GROUP BY ALL
)
SELECT listings.*, count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM listings LEFT JOIN records USING (table_name)
GROUP BY ALL
