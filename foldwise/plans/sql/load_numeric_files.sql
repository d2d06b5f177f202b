WITH split AS (
    SELECT file_name, line_no, kind,
           [trim(field, E' \t\r') FOR field IN string_split(split_part(line, '#', 1), ',')] AS fields
    FROM numeric_lines WHERE fields <> ['']
),
counted AS (
    SELECT *, len([field FOR field IN fields[2:] IF lower(field) IN ('', 'nan')]) AS missing,
           [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields[2:]] AS numbers
    FROM split
),
judged AS (
    SELECT *, CASE WHEN len(fields) <> if(kind = 'labelled', 17, 13) THEN 'bad_width'
                   WHEN NOT regexp_full_match(fields[1], '\d{1,18}') THEN 'bad_id'
                   WHEN missing + len([x FOR x IN numbers IF isfinite(x)]) < len(numbers) THEN 'bad_number'
                   WHEN missing > 0 THEN 'incomplete' ELSE 'ok' END AS status
    FROM counted
)
SELECT file_name, line_no, kind, status, if(v IS NULL, NULL, fields[1])::BIGINT AS sample_id,
       v[1] AS x1, v[2] AS x2, v[3] AS x3, v[4] AS x4, v[5] AS x5, v[6] AS x6, v[7] AS x7, v[8] AS x8, v[9] AS x9,
       v[10] AS x10, v[11] AS x11, v[12] AS x12, v[13] AS y1, v[14] AS y2, v[15] AS y3, v[16] AS y4
FROM (SELECT *, if(status IN ('ok', 'incomplete'), numbers, NULL) AS v FROM judged)
