-- Users who came on each day, by the day on which they first came.
WITH visits AS (
    SELECT DISTINCT user_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM user_behavior WHERE epoch_us(ts) <> 0
),
firsts AS (
    SELECT user_id, min(day) AS first_day FROM visits GROUP BY user_id
),
cohorts AS (
    SELECT first_day, count(*) AS new_users FROM firsts GROUP BY first_day
)
SELECT first_day, day, new_users, count(*) AS returned, count(*) / new_users AS share
FROM visits JOIN firsts USING (user_id) JOIN cohorts USING (first_day)
GROUP BY first_day, day, new_users
