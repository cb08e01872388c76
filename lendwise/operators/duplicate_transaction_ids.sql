-- Values of transaction_id on more than one row of account_transactions.
SELECT transaction_id, count(*) AS duplicate_count FROM account_transactions GROUP BY transaction_id HAVING count(*) > 1
