-- Users with 3-3-4 phones, the ZIP suffix split off the address and an empty extension.
WITH s AS (SELECT *, string_split(address, ' ') AS parts FROM users),
z AS (SELECT *, trim(CASE WHEN len(parts) >= 3 THEN array_to_string(parts[len(parts) - 1:], ' ') ELSE address END, ' ')
                  AS zip FROM s),
k AS (SELECT *, strlen(address) - strlen(zip) - 2 AS keep FROM z)
SELECT user_id, first_name, last_name, email,
       CASE WHEN strlen(phone) = 10 THEN substr(phone, 1, 3) || '-' || substr(phone, 4, 3) || '-' || substr(phone, 7, 4)
            ELSE phone END AS phone,
       date_of_birth,
       CASE WHEN address IS NULL THEN NULL WHEN keep <= 0 THEN '' ELSE trim(substr(address, 1, keep), ' ') END AS address,
       registration_date, account_balance, CAST(NULL AS VARCHAR) AS extension, zip AS zip_code
FROM k
