-- uses: verdicts
SELECT upload_id, verdict, v.year_month,
    CASE WHEN verdict = 'accepted' THEN count(DISTINCT branch) END AS branch_count,
    CASE WHEN verdict = 'accepted'
        THEN sum(if(l.year_month = v.year_month, total, 0))::DOUBLE END AS month_sales
FROM verdicts AS v LEFT JOIN lines AS l ON source = upload_id
GROUP BY upload_id, verdict, v.year_month
