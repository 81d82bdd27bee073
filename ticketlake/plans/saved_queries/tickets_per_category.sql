SELECT c.nom AS label, count(*) AS value
FROM fact_tickets t
JOIN dim_categoria c ON c.id = t.categoria_id
JOIN dim_temps d ON d.id = t.temps_id
WHERE d.`any` = 2025
GROUP BY c.nom
