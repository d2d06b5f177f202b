WITH training AS (
    SELECT problem, regexp_extract_all(line, '[^ \t\r]+')[:7] AS tokens FROM categorical_lines
    WHERE subset = 'train' AND regexp_full_match(array_to_string(tokens, ' '), '[01] [1-3] [1-3] [12] [1-3] [1-4] [12]')
),
levels AS (SELECT i, unnest(generate_series(1, [3, 3, 2, 3, 4, 2][i]))::INT AS value FROM range(1, 7) r(i))
SELECT problem, 'a' || i AS attribute, value,
       count(*) FILTER (tokens[1] = '0' AND tokens[i + 1] = value::VARCHAR) AS count_0,
       count(*) FILTER (tokens[1] = '1' AND tokens[i + 1] = value::VARCHAR) AS count_1,
       count_0 / nullif(count_if(tokens[1] = '0'), 0) AS share_0,
       count_1 / nullif(count_if(tokens[1] = '1'), 0) AS share_1, share_1 - share_0 AS difference
FROM training, levels GROUP BY problem, i, value
