-- Values of loan_id on more than one row of loans.
SELECT loan_id, count(*) AS duplicate_count FROM loans GROUP BY loan_id HAVING count(*) > 1
