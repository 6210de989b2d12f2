-- Store keys written by more than one distinct post.
SELECT date, "user", count(DISTINCT status_id) AS posts, count(*) AS versions,
       arg_max(status_id, (batch_id, status_id)) AS kept_status_id
FROM post_store GROUP BY 1, 2 HAVING count(DISTINCT status_id) > 1
