-- NULL count per column of users.
SELECT CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_user_id, CAST(sum(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_first_name, CAST(sum(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_last_name, CAST(sum(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_email, CAST(sum(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_phone, CAST(sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_date_of_birth, CAST(sum(CASE WHEN address IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_address, CAST(sum(CASE WHEN registration_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_registration_date, CAST(sum(CASE WHEN account_balance IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_account_balance
FROM users
