WITH local_pay AS (
    SELECT
        posting_id,
        load_date,
        coalesce(upper(currency), 'USD') AS currency,
        (min_amount + max_amount) / 2 * CASE lower(pay_interval)
            WHEN 'yearly' THEN 1
            WHEN 'monthly' THEN 12
            WHEN 'weekly' THEN 52
            WHEN 'daily' THEN 260
            WHEN 'hourly' THEN 2080
            ELSE if(min_amount < 1000 OR max_amount < 1000, 2080, 1)
        END AS yearly_local
    FROM $dated_postings
    WHERE isfinite(min_amount) AND isfinite(max_amount)
), quotes AS (
    SELECT currency AS quoted, rate_date, usd_rate AS rate
    FROM exchange_rates
    WHERE usd_rate > 0 AND NOT isnan(usd_rate)
)
SELECT
    posting_id,
    currency,
    yearly_local,
    if(currency = 'USD', 1, rate) AS usd_rate,
    yearly_local * usd_rate AS yearly_usd
FROM local_pay ASOF LEFT JOIN quotes ON currency = quoted AND load_date >= rate_date
