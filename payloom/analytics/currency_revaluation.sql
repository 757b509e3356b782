-- uses: transactions_upsert, stg_pay_periods
-- Amounts are whole cents and rates whole millionths.
WITH rates AS (
    SELECT upper(currency_code) AS code, CAST(rate_date AS DATE) AS day,
           CAST(TRY_CAST(CAST(units_per_usd AS VARCHAR) AS DECIMAL(25, 6)) * 1000000 AS HUGEINT) AS rate
    FROM exchange_rates
    WHERE rate > 0
    QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY _loaded_at DESC, rate DESC) = 1
), owed AS (
    SELECT currency_code, pay_date, status, CAST(net_pay_usd * 100 AS HUGEINT) AS net,
           CAST(CASE WHEN status = 'PENDING' THEN (SELECT max(rate_date) FROM exchange_rates)
                     ELSE CAST(CAST(processed_at AS DATE) AS VARCHAR) END AS DATE) AS cost_day
    FROM transactions_upsert
    LEFT JOIN (SELECT period_id, min(pay_date) AS pay_date FROM stg_pay_periods GROUP BY ALL) USING (period_id)
    WHERE status IN ('PROCESSED', 'PENDING') AND net_pay_usd IS NOT NULL
), rated AS (
    SELECT *, (SELECT arg_max(rate, day) FROM rates WHERE code = currency_code AND day <= pay_date) AS due_rate,
           (SELECT arg_max(rate, day) FROM rates WHERE code = currency_code AND day <= cost_day) AS cost_rate
    FROM owed
), valued AS (
    SELECT *, sign(net) * ((abs(net) * due_rate + 500000) // 1000000) AS payout,
           sign(net) * ((abs(payout) * 2000000 + cost_rate) // (2 * cost_rate)) AS cost
    FROM rated
)
SELECT currency_code, pay_date, status,
       count(*) AS payment_count,
       count(*) - count(cost) AS unrated_count,
       CAST(coalesce(sum(net) FILTER (cost IS NOT NULL), 0) * 0.01 AS DECIMAL(22, 2)) AS net_usd,
       CAST(coalesce(sum(payout) FILTER (cost IS NOT NULL), 0) * 0.01 AS DECIMAL(32, 2)) AS payout_amount,
       CAST(coalesce(sum(cost), 0) * 0.01 AS DECIMAL(32, 2)) AS cost_usd,
       CAST(net_usd - cost_usd AS DECIMAL(33, 2)) AS gain_usd
FROM valued
GROUP BY currency_code, pay_date, status
