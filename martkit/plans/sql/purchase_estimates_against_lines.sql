WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY orden_id, medicamento_id, cantidad_solicitada, costo_unitario_compra, subtotal
    ) AS entry
    FROM detalle_ordenes_compra
)
SELECT orden_id, count(detalle_orden_id) AS lineas,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS total_lineas,
       (costo_total_estimado - total_lineas)::DECIMAL(22, 2) AS diferencia,
       count(*) FILTER (entry > 1) AS repetidas,
       count(*) FILTER (
           abs(subtotal - cantidad_solicitada::BIGINT * costo_unitario_compra)
           > 0.005 * (abs(cantidad_solicitada::BIGINT) + 1)
       ) AS incoherentes
FROM ordenes_compra
LEFT JOIN lines USING (orden_id)
GROUP BY orden_id, costo_total_estimado
