WITH observed AS (
  SELECT lower(trim(series_id)) AS series, indicator_date AS day, arg_max(value, observation_id) AS value
  FROM economic_indicators WHERE value IS NOT NULL AND indicator_date <= DATE '2025-06-30' GROUP BY ALL),
first_value AS (SELECT series, arg_min(value, day) AS value FROM observed GROUP BY series),
days AS (SELECT CAST(range AS DATE) AS day, series FROM range(DATE '2022-07-01', DATE '2025-07-01', INTERVAL 1 DAY), (SELECT DISTINCT series FROM observed)),
known AS (SELECT d.day, d.series, coalesce(o.value, f.value) AS value
          FROM days d ASOF LEFT JOIN observed o ON d.series = o.series AND d.day >= o.day LEFT JOIN first_value f ON d.series = f.series),
wide AS (PIVOT known ON series IN ('gdp_growth_rate', 'unemployment_rate', 'inflation_rate', 'federal_funds_rate', 'sp500_index', 'vix_index',
  'consumer_confidence_index', 'housing_price_index', '10yr_treasury_yield', 'mortgage_rate_30yr') USING first(value) GROUP BY day)
SELECT day AS indicator_date, gdp_growth_rate, unemployment_rate, inflation_rate, federal_funds_rate, sp500_index, vix_index,
       consumer_confidence_index, housing_price_index, "10yr_treasury_yield", mortgage_rate_30yr,
       CASE WHEN gdp_growth_rate >= 3 THEN 'Strong Growth' WHEN gdp_growth_rate >= 2 THEN 'Moderate Growth'
            WHEN gdp_growth_rate >= 0 THEN 'Slow Growth' WHEN gdp_growth_rate < 0 THEN 'Recession' END AS economic_health,
       CASE WHEN unemployment_rate < 4 THEN 'Low' WHEN unemployment_rate < 6 THEN 'Normal' WHEN unemployment_rate >= 6 THEN 'High' END AS unemployment_level,
       CASE WHEN vix_index < 15 THEN 'Low Volatility' WHEN vix_index < 25 THEN 'Normal Volatility' WHEN vix_index >= 25 THEN 'High Volatility' END AS market_volatility,
       CASE WHEN federal_funds_rate < 2 THEN 'Low Rate' WHEN federal_funds_rate < 4 THEN 'Normal Rate' WHEN federal_funds_rate >= 4 THEN 'High Rate' END AS rate_environment,
       CASE WHEN inflation_rate < 2 THEN 'Low Inflation' WHEN inflation_rate < 3 THEN 'Target Inflation'
            WHEN inflation_rate < 5 THEN 'Elevated Inflation' WHEN inflation_rate >= 5 THEN 'High Inflation' END AS inflation_category
FROM wide
