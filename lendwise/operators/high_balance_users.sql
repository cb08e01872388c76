-- Users with balance strictly above twice the exact mean balance.
SELECT * FROM users
WHERE (SELECT count(account_balance) FROM users) > 0
  AND account_balance * (SELECT count(account_balance) FROM users) > 2 * (SELECT sum(account_balance) FROM users)
