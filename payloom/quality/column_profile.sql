WITH cells (table_name, column_name, cell) AS (
    SELECT 'employees', * FROM (SELECT CAST(COLUMNS(* EXCLUDE _loaded_at) AS VARCHAR) FROM employees)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pay_periods', * FROM (SELECT CAST(COLUMNS(* EXCLUDE _loaded_at) AS VARCHAR) FROM pay_periods)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pay_transactions', *
    FROM (SELECT CAST(COLUMNS(* EXCLUDE _loaded_at) AS VARCHAR) FROM pay_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared (table_name, column_name, column_type) AS (
    SELECT 'employees', column_name, column_type FROM (DESCRIBE employees)
    UNION ALL
    SELECT 'pay_periods', column_name, column_type FROM (DESCRIBE pay_periods)
    UNION ALL
    SELECT 'pay_transactions', column_name, column_type FROM (DESCRIBE pay_transactions)
), counted AS (
    SELECT table_name, column_name, cell, coalesce(copies, 0) AS copies,
           CASE WHEN column_type = 'VARCHAR' THEN cell END AS word,
           CASE WHEN column_type IN ('DOUBLE', 'BIGINT') THEN TRY_CAST(nullif(cell, 'nan') AS DOUBLE) END
               AS number
    FROM declared
    LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (table_name, column_name)
    WHERE column_name <> '_loaded_at'
)
SELECT table_name, column_name,
       CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(coalesce(sum(copies) FILTER (cell IS NULL), 0) AS BIGINT) AS null_count,
       count(DISTINCT CASE WHEN number = 0 THEN 'either zero' ELSE cell END) AS distinct_count,
       min(number) AS min_number,
       max(number) AS max_number,
       CAST(max(length(word)) AS INTEGER) AS max_length,
       first(word ORDER BY copies DESC, word) FILTER (word IS NOT NULL) AS top_value,
       max(copies) FILTER (word IS NOT NULL) AS top_count
FROM counted
GROUP BY table_name, column_name
