-- Phone beside its cleaned form.
WITH b AS (SELECT phone, regexp_replace(substr(phone, 1, 50), '[+\-.() ]', '', 'g') AS bare FROM users)
SELECT phone,
       substr(CASE WHEN starts_with(bare, '001') THEN substr(bare, 4)
                   WHEN length(bare) = 11 AND starts_with(bare, '1') THEN substr(bare, 2) ELSE bare END, 1, 20)
         AS cleaned_phone
FROM b
