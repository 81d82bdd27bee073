SELECT CASE grouping(p.continent) + grouping(p.country) + grouping(p.region) + grouping(p.city)
         WHEN 4 THEN 'all' WHEN 3 THEN 'continent' WHEN 2 THEN 'country' WHEN 1 THEN 'region' ELSE 'city' END AS grain,
  p.continent, p.country, p.region, p.city, count(*) AS tickets, avg(CAST(f.resolution_minutes AS DOUBLE) / 60) AS avg_resolution_hours,
  count(*) FILTER (WHERE f.breached) AS breaches
FROM fact f
JOIN submitter s USING (ticket_id)
LEFT JOIN (SELECT * FROM locations QUALIFY count(*) OVER (PARTITION BY lower(trim(city))) = 1) p
  ON lower(trim(p.city)) = lower(trim(s.location))
GROUP BY ROLLUP (p.continent, p.country, p.region, p.city)
