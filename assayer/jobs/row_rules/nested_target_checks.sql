SELECT maintenance_id,
    nullif(concat_ws(',',
        CASE WHEN inspection.wear_percent IS NULL THEN 'wear_is_null' END,
        CASE WHEN checklist['lockout'] IS NULL THEN 'lockout_is_null' END,
        CASE WHEN parts_list[1] IS NULL THEN 'first_spare_is_null' END), '') AS errors,
    nullif(concat_ws(',',
        CASE WHEN inspection.wear_percent NOT BETWEEN 0 AND 100 THEN 'wear_not_in_range' END,
        CASE WHEN list_count(parts_list) < len(parts_list) OR list_contains(parts_list, '') THEN 'blank_spare' END,
        CASE WHEN checklist IS NULL THEN 'checklist_missing' END), '') AS warnings
FROM maintenance_records
