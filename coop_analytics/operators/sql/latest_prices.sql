-- Every quote on its crop's own latest market date.
SELECT price_id, crop_type_id, market_date, price_per_bushel
FROM commodity_prices p
WHERE market_date = (SELECT MAX(market_date) FROM commodity_prices q WHERE q.crop_type_id = p.crop_type_id)
