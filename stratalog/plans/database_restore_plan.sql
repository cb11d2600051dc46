-- Newest dump of every listed database; a dump belongs to the longest database name it matches.
WITH hosts AS (SELECT db_name, arg_max(db_host, line_no) AS db_host FROM database_hosts GROUP BY db_name),
own AS (
    SELECT h.db_name, d.* FROM hosts h
    JOIN database_dumps d ON contains(d.key, h.db_name) AND contains(d.key, replace(h.db_host, '.', '_'))
    WHERE d.key LIKE '%.tar.gz'
    QUALIFY rank() OVER (PARTITION BY d.key ORDER BY length(h.db_name) DESC) = 1
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY db_name) AS dumps FROM own
    QUALIFY row_number() OVER (PARTITION BY db_name ORDER BY last_modified DESC, key DESC) = 1
)
SELECT h.db_name, h.db_host, CASE WHEN n.key IS NULL THEN 'no_dump' ELSE 'ok' END AS status, coalesce(n.dumps, 0) AS dumps,
       n.key AS dump_key, n.size, n.last_modified
FROM hosts h LEFT JOIN newest n ON n.db_name = h.db_name
