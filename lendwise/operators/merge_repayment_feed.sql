-- Repayments with valid feed rows merged in; the last row by file date, file name, line wins.
WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS t FROM repayment_feed),
f AS (SELECT file_name, line_number, t,
             list_transform(regexp_extract_all(t || ',', '((?:[^,"]|"[^"]*")*),', 1),
                            lambda x: regexp_replace(trim(x, ' '), '^"(.*)"$', '\1')) AS fs
      FROM l WHERE line_number <> 1 AND t <> ''),
v AS (SELECT file_name, line_number,
             CASE WHEN regexp_full_match(fs[1], '[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS rid,
             CASE WHEN regexp_full_match(fs[2], '[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS lid,
             CASE WHEN regexp_full_match(fs[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(fs[3] AS DECIMAL(18,2)) END AS amt,
             CASE WHEN regexp_full_match(fs[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[4] AS DATE) END AS d,
             len(fs) AS n
      FROM f),
w AS (SELECT file_name, line_number, rid AS repayment_id, lid AS loan_id, amt AS amount, d AS repayment_date
      FROM v WHERE n = 4 AND rid > 0 AND lid > 0 AND amt IS NOT NULL AND d IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY repayment_id
                                   ORDER BY CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})(_resend)?\.csv$', 1) AS DATE) DESC,
                                            file_name DESC, line_number DESC) AS rn
      FROM w)
SELECT repayment_id, loan_id, amount, repayment_date FROM o WHERE rn = 1
UNION ALL
SELECT repayment_id, loan_id, amount, repayment_date FROM repayments WHERE repayment_id NOT IN (SELECT repayment_id FROM w)
