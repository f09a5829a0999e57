SELECT own.product, own.timestamp, own.close, base.close / quote.close AS implied_close,
       ((own.close - implied_close) / implied_close) * 100 AS deviation_pct
FROM products
JOIN stored_candles AS own ON own.product = products.product
JOIN stored_candles AS base ON base.product = base_asset || '-USD' AND base.timestamp = own.timestamp
JOIN stored_candles AS quote ON quote.product = quote_asset || '-USD' AND quote.timestamp = own.timestamp
WHERE quote_asset <> 'USD'
