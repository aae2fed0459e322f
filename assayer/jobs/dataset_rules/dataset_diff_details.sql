WITH s AS (
    SELECT * FROM user_orders QUALIFY count(*) OVER (PARTITION BY order_id, user_id) = 1
), r AS (
    SELECT * FROM migrated_orders QUALIFY count(*) OVER (PARTITION BY order_id_ref, user_id_ref) = 1
), cells AS (
    SELECT record_id,
           unnest(['total_amount', 'item_count', 'discount_percentage', 'order_status', 'sales_region', 'order_on'])
               AS column_name,
           unnest([s.total_amount, s.item_count, s.discount_percentage]) AS source_number,
           unnest([r.total_amount, r.item_count, r.discount_percentage]) AS ref_number,
           unnest([NULL, NULL, NULL, s.order_status, s.sales_region, s.order_on]) AS source_text,
           unnest([NULL, NULL, NULL, r.order_status, r.sales_region, r.order_on]) AS ref_text
    FROM s JOIN r ON order_id IS NOT DISTINCT FROM order_id_ref AND user_id IS NOT DISTINCT FROM user_id_ref
)
SELECT * FROM cells WHERE source_number IS DISTINCT FROM ref_number OR source_text IS DISTINCT FROM ref_text
