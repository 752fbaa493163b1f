-- Stock items at or below their reorder level, with shortfall and restock cost.
SELECT stock_id, product_name,
       CAST(reorder_level - quantity_on_hand AS DECIMAL(13,2)) AS shortfall,
       CAST(CAST(reorder_level - quantity_on_hand AS DECIMAL(13,2)) * cost_per_unit AS DECIMAL(38,4)) AS reorder_cost
FROM fertilizer_stock
WHERE reorder_level IS NOT NULL AND quantity_on_hand <= reorder_level
