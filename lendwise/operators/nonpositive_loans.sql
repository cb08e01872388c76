-- Loans with principal zero or negative.
SELECT * FROM loans WHERE amount <= 0
