-- Invalid feed lines with the first rule each breaks.
WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS t FROM repayment_feed),
f AS (SELECT file_name, line_number, t, line,
             list_transform(regexp_extract_all(t || ',', '((?:[^,"]|"[^"]*")*),', 1),
                            lambda x: regexp_replace(trim(x, ' '), '^"(.*)"$', '\1')) AS fs
      FROM (SELECT l.*, r.line FROM l JOIN repayment_feed r USING (file_name, line_number)) l
      WHERE line_number <> 1 AND t <> ''),
v AS (SELECT file_name, line_number, line,
             CASE WHEN regexp_full_match(fs[1], '[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS rid,
             CASE WHEN regexp_full_match(fs[2], '[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS lid,
             CASE WHEN regexp_full_match(fs[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(fs[3] AS DECIMAL(18,2)) END AS amt,
             CASE WHEN regexp_full_match(fs[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fs[4] AS DATE) END AS d,
             len(fs) AS n
      FROM f)
SELECT file_name, line_number, line,
       CASE WHEN n <> 4 THEN 'field_count' WHEN rid IS NULL OR rid <= 0 THEN 'bad_repayment_id'
            WHEN lid IS NULL OR lid <= 0 THEN 'bad_loan_id' WHEN amt IS NULL THEN 'bad_amount'
            ELSE 'bad_repayment_date' END AS reason
FROM v WHERE NOT COALESCE(n = 4 AND rid > 0 AND lid > 0 AND amt IS NOT NULL AND d IS NOT NULL, false)
