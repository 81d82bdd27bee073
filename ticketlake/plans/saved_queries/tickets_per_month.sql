SELECT date_format(min(d.data), 'yyyy-MM') AS label, count(*) AS value
FROM fact_tickets t
JOIN dim_temps d ON d.id = t.temps_id
GROUP BY d.`any`, d.mes
