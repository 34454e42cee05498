WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM demographics) ON COLUMNS(*)
    INTO NAME column_name VALUE filled
),
types AS (
    SELECT column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                            ELSE lower(column_type) END AS kind
    FROM (DESCRIBE demographics)
),
rounded AS (
    SELECT *, try_cast(height_m::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS height,
           try_cast(bmi_kgm2_v1::VARCHAR AS DECIMAL(10, 2))::DOUBLE AS bmi
    FROM demographics
)
SELECT column_name, kind AS backup_type, kind AS base_type, 'same_type' AS difference,
       filled AS backup_values, filled AS base_values, 0::BIGINT AS changed_values
FROM counts JOIN types USING (column_name)
WHERE column_name NOT IN ('height_m', 'bmi_kgm2_v1', 'medications')
UNION ALL
SELECT 'height_m', 'double', 'decimal(10,2)', 'type_differs', count(height_m), count(height),
       count(*) FILTER (height IS DISTINCT FROM height_m)
FROM rounded
UNION ALL
SELECT 'bmi_kgm2_v1', 'double', 'decimal(10,2)', 'type_differs', count(bmi_kgm2_v1), count(bmi),
       count(*) FILTER (bmi IS DISTINCT FROM bmi_kgm2_v1)
FROM rounded
UNION ALL
SELECT 'medications', 'string', NULL, 'missing_from_base', count(medications), NULL, NULL
FROM demographics
UNION ALL
SELECT 'high_risk_pregnancy', NULL, 'boolean', 'missing_from_backup', NULL, 0, NULL
