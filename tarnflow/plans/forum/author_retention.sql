-- uses: forum_rows
WITH visits AS (
    SELECT DISTINCT subreddit, named_author, date_trunc('week', created_day)::DATE AS visit_week
    FROM forum_rows
    WHERE topic = 'comments' AND subreddit IS NOT NULL AND named_author IS NOT NULL AND created_day IS NOT NULL
), cohorts AS (
    SELECT subreddit, named_author, min(visit_week) AS cohort_week,
           count(*) OVER (PARTITION BY subreddit, min(visit_week)) AS cohort_size
    FROM visits
    GROUP BY subreddit, named_author
)
SELECT subreddit, cohort_week, ((visit_week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active,
       cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (subreddit, named_author)
GROUP BY subreddit, cohort_week, visit_week, cohort_size
