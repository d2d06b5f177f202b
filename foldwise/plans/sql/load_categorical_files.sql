WITH split AS (
    SELECT *, regexp_extract_all(line, '[^ \t\r]+') AS tokens, array_to_string(tokens[:7], ' ') AS head
    FROM categorical_lines
),
judged AS (
    SELECT *, CASE WHEN len(tokens) < 7 THEN 'short'
                   WHEN NOT regexp_full_match(head, '[+-]?\d+( [+-]?\d+)*') THEN 'bad_number'
                   WHEN NOT regexp_full_match(
                       coalesce(array_to_string([try_cast(token AS INT) FOR token IN tokens[:7]], ' '), ''),
                       '[01] [1-3] [1-3] [12] [1-3] [1-4] [12]'
                   ) THEN 'out_of_range' ELSE 'ok' END AS status
    FROM split WHERE len(tokens) > 0
)
SELECT file_name, line_no, problem, subset, status, v[1]::INT AS label, v[2]::INT AS a1, v[3]::INT AS a2,
       v[4]::INT AS a3, v[5]::INT AS a4, v[6]::INT AS a5, v[7]::INT AS a6, v[8] AS tag
FROM (SELECT *, if(status = 'ok', tokens, NULL) AS v FROM judged)
