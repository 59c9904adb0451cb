-- Attempts, failures, landed copies and first success per requested product slice.
SELECT product, run_date, slice_start, slice_end, count(*) AS attempts,
       count(*) FILTER (WHERE http_status <> 200) AS failed, count(*) FILTER (WHERE http_status = 200) AS landed,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, min(fetched_at) FILTER (WHERE http_status = 200) AS first_success
FROM responses GROUP BY 1, 2, 3, 4
