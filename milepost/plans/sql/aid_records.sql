-- Record type 8: the net aid per student, well-formed term and fund.
SELECT rtrim(stdnt_id, ' ') AS stdnt_id, rtrim(term, ' ') AS term, rtrim(fund_cd, ' ') AS fund_cd,
       coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM financial_aid)
WHERE regexp_full_match(term, '[0-9]{4}[123] *') AND left(term, 4) BETWEEN '1001' AND '9998'
GROUP BY ALL
