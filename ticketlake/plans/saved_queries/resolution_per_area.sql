SELECT a.nom AS label, avg(t.temps_resolucio) AS value
FROM fact_tickets t
JOIN dim_area a ON a.id = t.area_id
WHERE t.estat = 'resolt'
GROUP BY a.nom
