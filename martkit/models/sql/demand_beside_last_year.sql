WITH demand AS (
    SELECT medicamento_id, date_trunc('month', fecha_emision)::DATE AS ordered,
           sum(cantidad_solicitada)::BIGINT AS units
    FROM detalle_ordenes_compra
    JOIN ordenes_compra USING (orden_id)
    WHERE cantidad_solicitada > 0 AND medicamento_id IS NOT NULL AND fecha_emision IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT DISTINCT medicamento_id, make_date(2024, unnest(range(1, 13)), 1) AS mes
    FROM demand
    WHERE year(ordered) < 2024
)
SELECT m.medicamento_id, mes, coalesce(d.units, 0) AS demanda, coalesce(e.units, 0) AS last_year
FROM months m
LEFT JOIN demand d ON d.medicamento_id = m.medicamento_id AND d.ordered = mes
LEFT JOIN demand e ON e.medicamento_id = m.medicamento_id AND e.ordered = mes - INTERVAL 1 YEAR
ORDER BY m.medicamento_id, mes
