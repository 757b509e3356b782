-- uses: transactions_upsert, current_terms
WITH posted AS (
    SELECT period_id, country_code, department, status, coalesce(gross_pay_usd, 0) AS gross,
           coalesce(deductions_usd, 0) AS deductions, coalesce(net_pay_usd, 0) AS net
    FROM transactions_upsert
    LEFT JOIN current_terms USING (employee_id)
    WHERE status IN ('PROCESSED', 'PENDING')
), postings AS (
    SELECT *, 'wage_expense' AS account, gross AS debit FROM posted
    UNION ALL SELECT *, 'withholdings_payable', -deductions FROM posted
    UNION ALL SELECT *, CASE status WHEN 'PROCESSED' THEN 'bank' ELSE 'wages_payable' END, -net FROM posted
    UNION ALL SELECT *, 'suspense', deductions + net - gross FROM posted
)
SELECT period_id, country_code, department, account,
       CAST(greatest(sum(debit), 0) AS DECIMAL(22, 2)) AS debit_usd,
       CAST(greatest(-sum(debit), 0) AS DECIMAL(22, 2)) AS credit_usd
FROM postings
GROUP BY period_id, country_code, department, account
HAVING sum(debit) <> 0
