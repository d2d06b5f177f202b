WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), named AS (
    SELECT *, sha256(length(role) || ':' || role || text) AS turn_id FROM filled
), members AS (
    SELECT conv_id, row_number() OVER so_far AS depth, string_agg(turn_id, '') OVER so_far AS path, role, text
    FROM named WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, turn_id ROWS UNBOUNDED PRECEDING)
    UNION ALL SELECT DISTINCT conv_id, 0, '', NULL, NULL FROM filled
), nodes AS (
    SELECT path, depth, role, text, min(conv_id) AS conv_id, count(*) AS n_convs FROM members GROUP BY ALL
), families AS (
    SELECT path[:-65] AS path, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1
), subtrees AS (
    SELECT left(path, 64 * above) AS path, count_if(n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * coalesce(strlen(text), 0)) AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes LEFT JOIN families USING (path)) GROUP BY 1
)
SELECT own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves::BIGINT AS n_leaves, saved_tokens::BIGINT AS saved_tokens, own.role, own.text
FROM nodes own JOIN subtrees USING (path) LEFT JOIN families USING (path)
LEFT JOIN nodes parent ON parent.path = own.path[:-65] AND parent.depth = own.depth - 1
