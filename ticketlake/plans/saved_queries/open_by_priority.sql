-- Open tickets per priority with their mean age in hours at the reporting time.
SELECT f.priority_name,
       count(*) AS open_tickets,
       avg(timestampdiff(SECOND, f.created_at, to_timestamp(:as_of)) / 3600.0) AS avg_age_hours,
       count_if(f.agent_code IS NULL) AS unassigned
FROM fact_tickets f
WHERE f.status IN ('New', 'In Progress')
GROUP BY f.priority_name, f.priority_level
ORDER BY f.priority_level
