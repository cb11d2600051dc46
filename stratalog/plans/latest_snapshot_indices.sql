-- Per repository, the snapshot with the greatest end time (ties by greatest name) and its visible indices.
WITH inv AS (SELECT DISTINCT * FROM inventory), snaps AS (
    SELECT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.repository') END AS repository,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.snapshot') END AS snapshot,
           CASE WHEN json_valid(config) THEN try_cast(json_extract(config, '$.end_time_in_millis') AS BIGINT) END AS end_time_in_millis,
           CASE WHEN json_valid(config) THEN try_cast(json_extract(config, '$.indices') AS VARCHAR[]) END AS indices
    FROM inv WHERE resource_type = 'search_snapshot'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY repository
                                 ORDER BY end_time_in_millis DESC NULLS LAST, snapshot DESC NULLS LAST) AS rn
    FROM snaps
)
SELECT repository, snapshot, end_time_in_millis,
       array_to_string(list_filter(indices, lambda i: NOT starts_with(i, '.')), ',') AS indices
FROM ranked WHERE rn = 1
