WITH l AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM loans WHERE start_date < DATE '2025-05-01')
), days AS (
    SELECT n, loan_id, amount, unnest(generate_series(start_date, DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS d FROM l
), paid AS (
    SELECT loan_id, repayment_date AS d, sum(sum(amount)) OVER (PARTITION BY loan_id ORDER BY repayment_date) AS paid
    FROM repayments WHERE amount IS NOT NULL AND repayment_date IS NOT NULL GROUP BY loan_id, repayment_date
), owed AS (
    SELECT n, days.d, CASE WHEN amount IS NOT NULL THEN greatest(amount - coalesce(paid, 0), 0) END AS owed
    FROM days ASOF LEFT JOIN paid ON days.loan_id = paid.loan_id AND days.d >= paid.d
), totals AS (
    SELECT n, sum(owed) AS money_days, max(owed) FILTER (d = DATE '2025-04-30') AS principal_owed FROM owed GROUP BY n
)
SELECT user_id, loan_id, amount AS loan_amount, principal_owed, money_days::DOUBLE * interest_rate::DOUBLE / 36500 AS accrued_interest,
       principal_owed::DOUBLE + money_days::DOUBLE * interest_rate::DOUBLE / 36500 AS payoff_amount
FROM l JOIN totals USING (n)
