-- Quotes passing not-null, crop reference and length checks.
SELECT * FROM commodity_prices p
WHERE crop_type_id IS NOT NULL AND market_date IS NOT NULL AND price_per_bushel IS NOT NULL
  AND EXISTS (SELECT 1 FROM crop_types c WHERE c.crop_type_id = p.crop_type_id)
  AND COALESCE(length(market_name) <= 100, true)
