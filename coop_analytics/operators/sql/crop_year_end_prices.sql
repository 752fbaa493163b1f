-- Each crop's own last quote of every calendar year (highest price_id on that date).
SELECT settlement_year, crop_type_id, market_date, price_id, price_per_bushel FROM (
    SELECT CAST(year(market_date) AS INTEGER) AS settlement_year, crop_type_id, market_date, price_id, price_per_bushel,
           row_number() OVER (PARTITION BY year(market_date), crop_type_id ORDER BY market_date DESC, price_id DESC) AS rk
    FROM commodity_prices) WHERE rk = 1
