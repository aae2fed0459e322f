WITH steps AS (
    SELECT table_name, captured_at AS later,
        lag(captured_at) OVER (PARTITION BY table_name ORDER BY captured_at) AS earlier
    FROM (SELECT DISTINCT table_name, captured_at FROM schema_snapshots) QUALIFY earlier IS NOT NULL
), old AS (
    SELECT table_name, later, field_path, data_type AS old_type, is_nullable AS was_nullable
    FROM steps JOIN schema_snapshots USING (table_name) WHERE captured_at = earlier
), new AS (
    SELECT table_name, later, field_path, data_type AS new_type, is_nullable
    FROM steps JOIN schema_snapshots USING (table_name) WHERE captured_at = later
), fields AS (
    SELECT *, coalesce(
        list_position(['tinyint', 'smallint', 'int', 'bigint'], new_type)
            - list_position(['tinyint', 'smallint', 'int', 'bigint'], old_type),
        list_position(['float', 'double'], new_type) - list_position(['float', 'double'], old_type)) AS growth
    FROM old FULL JOIN new USING (table_name, later, field_path)
    WHERE old_type IS DISTINCT FROM new_type OR was_nullable <> is_nullable
)
SELECT table_name, later AS captured_at, field_path,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            WHEN growth > 0 THEN 'widened' WHEN growth < 0 THEN 'narrowed' WHEN old_type <> new_type THEN 'retyped'
            WHEN is_nullable THEN 'now_nullable' ELSE 'now_required' END AS change_kind,
       old_type, new_type,
       change_kind IN ('dropped', 'narrowed', 'retyped') OR coalesce(is_nullable > was_nullable, false) AS is_breaking
FROM fields
