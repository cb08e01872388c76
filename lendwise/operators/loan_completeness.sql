-- Row count and non-NULL counts in loans.
SELECT count(*) AS total_loans, count(user_id) AS user_id_not_null, count(amount) AS loan_amount_not_null FROM loans
