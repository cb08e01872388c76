-- Instalments and repayments of a loan as stretches of one line of money; where two overlap, one pays the other.
WITH i AS (SELECT loan_id, instalment_number, due_date,
                  CAST(COALESCE(principal_due, 0) + COALESCE(interest_due, 0) AS DECIMAL(38,2)) AS m
           FROM loan_instalments WHERE COALESCE(principal_due, 0) + COALESCE(interest_due, 0) > 0),
r AS (SELECT loan_id, repayment_id, repayment_date, CAST(amount AS DECIMAL(38,2)) AS m FROM repayments WHERE loan_id IS NOT NULL AND amount > 0),
ic AS (SELECT *, sum(m) OVER (PARTITION BY loan_id ORDER BY due_date NULLS LAST, instalment_number ROWS UNBOUNDED PRECEDING) AS b FROM i),
rc AS (SELECT *, sum(m) OVER (PARTITION BY loan_id ORDER BY repayment_date NULLS LAST, repayment_id ROWS UNBOUNDED PRECEDING) AS b FROM r),
it AS (SELECT loan_id, max(b) AS total FROM ic GROUP BY loan_id),
rt AS (SELECT loan_id, max(b) AS total FROM rc GROUP BY loan_id),
met AS (SELECT ic.loan_id, instalment_number, repayment_id, due_date, repayment_date,
               least(ic.b, rc.b) - greatest(ic.b - ic.m, rc.b - rc.m) AS amount
        FROM ic JOIN rc ON ic.loan_id = rc.loan_id AND ic.b > rc.b - rc.m AND rc.b > ic.b - ic.m),
unpaid AS (SELECT ic.loan_id, instalment_number, NULL, due_date, NULL, ic.b - greatest(ic.b - ic.m, COALESCE(rt.total, 0))
           FROM ic LEFT JOIN rt USING (loan_id) WHERE ic.b > COALESCE(rt.total, 0)),
unused AS (SELECT rc.loan_id, NULL, repayment_id, NULL, repayment_date, rc.b - greatest(rc.b - rc.m, COALESCE(it.total, 0))
           FROM rc LEFT JOIN it USING (loan_id) WHERE rc.b > COALESCE(it.total, 0))
SELECT loan_id, instalment_number, repayment_id, due_date, repayment_date, amount, repayment_date - due_date AS days_late
FROM (SELECT * FROM met UNION ALL SELECT * FROM unpaid UNION ALL SELECT * FROM unused)
