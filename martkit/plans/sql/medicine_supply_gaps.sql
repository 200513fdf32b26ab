WITH days AS (
    SELECT medicamento_id, DATE '2024-01-01' + unnest(range(731))::INT AS day FROM medicamentos
), bare AS (
    SELECT *, day - row_number() OVER (PARTITION BY medicamento_id ORDER BY day)::INT AS stretch
    FROM days d
    WHERE NOT EXISTS (
        FROM lotes l
        WHERE l.medicamento_id = d.medicamento_id
          AND day BETWEEN fecha_ingreso::DATE AND coalesce(fecha_vencimiento, DATE '9999-12-31')
    )
), gaps AS (
    SELECT medicamento_id, min(day) AS desde, max(day) AS hasta, count(*)::INT AS dias
    FROM bare GROUP BY medicamento_id, stretch
)
SELECT *, (
    SELECT coalesce(sum(cantidad_solicitada), 0)::BIGINT
    FROM detalle_ordenes_compra l JOIN ordenes_compra USING (orden_id)
    WHERE l.medicamento_id = g.medicamento_id AND cantidad_solicitada > 0
      AND estado IS DISTINCT FROM 'Cancelada' AND fecha_emision IS NOT NULL
      AND greatest(desde, fecha_emision) <= least(hasta, fecha_entrega_esperada)
) AS unidades_pedidas
FROM gaps g
