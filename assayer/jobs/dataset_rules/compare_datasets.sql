WITH source AS (
    SELECT order_id, user_id, count(*) AS n, any_value(o) AS s FROM user_orders o GROUP BY ALL
), ref AS (
    SELECT order_id_ref, user_id_ref, count(*) AS n, any_value(m) AS r FROM migrated_orders m GROUP BY ALL
), paired AS (
    SELECT coalesce(order_id, order_id_ref) AS order_id, coalesce(user_id, user_id_ref) AS user_id,
           coalesce(source.n, 0) AS source_rows, coalesce(ref.n, 0) AS ref_rows,
           CASE WHEN source.n = 1 AND ref.n = 1 THEN nullif(concat_ws(',',
               CASE WHEN s.discount_percentage IS DISTINCT FROM r.discount_percentage THEN 'discount_percentage' END,
               CASE WHEN s.item_count IS DISTINCT FROM r.item_count THEN 'item_count' END,
               CASE WHEN s.order_on IS DISTINCT FROM r.order_on THEN 'order_on' END,
               CASE WHEN s.order_status IS DISTINCT FROM r.order_status THEN 'order_status' END,
               CASE WHEN s.sales_region IS DISTINCT FROM r.sales_region THEN 'sales_region' END,
               CASE WHEN s.total_amount IS DISTINCT FROM r.total_amount
                   THEN 'total_amount' END), '') END AS changed_columns
    FROM source FULL JOIN ref ON order_id IS NOT DISTINCT FROM order_id_ref AND user_id IS NOT DISTINCT FROM user_id_ref
)
SELECT order_id, user_id, source_rows, ref_rows,
       CASE WHEN ref_rows = 0 THEN 'row_extra' WHEN source_rows = 0 THEN 'row_missing'
            WHEN source_rows > 1 OR ref_rows > 1 THEN 'ambiguous'
            WHEN changed_columns IS NULL THEN 'same' ELSE 'changed' END AS status,
       changed_columns
FROM paired
