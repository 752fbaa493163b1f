-- Stock rows passing not-null and length checks.
SELECT * FROM fertilizer_stock
WHERE product_name IS NOT NULL AND quantity_on_hand IS NOT NULL AND unit IS NOT NULL AND cost_per_unit IS NOT NULL
  AND length(product_name) <= 100 AND COALESCE(length(manufacturer_name) <= 100, true) AND length(unit) <= 20
