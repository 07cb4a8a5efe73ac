WITH days AS (
    SELECT store_id, full_date, sum(amount)::DECIMAL(28, 2) AS amount
    FROM {dated_facts} WHERE store_id IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, quantile_disc(amount, 0.5) OVER (PARTITION BY store_id, isodow(full_date)) AS usual_amount FROM days
)
SELECT *, quantile_disc(abs(amount - usual_amount), 0.5) OVER peers::DECIMAL(28, 2) AS usual_deviation,
       CASE WHEN amount > usual_amount THEN 'high' ELSE 'low' END AS direction
FROM centred
WINDOW peers AS (PARTITION BY store_id, isodow(full_date))
QUALIFY count(*) OVER peers >= 8 AND usual_deviation > 0 AND abs(amount - usual_amount) > 5 * usual_deviation
