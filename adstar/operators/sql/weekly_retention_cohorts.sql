a AS (SELECT DISTINCT UserID, CAST(date_trunc('week', Timestamp) AS DATE) AS wk FROM ad_events),
c AS (SELECT UserID, min(wk) AS cohort_week FROM a GROUP BY UserID),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users, sz.cohort_size
FROM a JOIN c USING (UserID) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, 2, sz.cohort_size
