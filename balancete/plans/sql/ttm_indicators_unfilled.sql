-- with zero_filled_metrics = ttm_metrics
SELECT * FROM ttm_indicators
