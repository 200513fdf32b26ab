SELECT medicamento_id, max(fecha_emision) AS ultima_compra,
       last(costo_unitario_compra ORDER BY fecha_emision, detalle_orden_id)
           AS costo_unitario_ultima_compra,
       sum(cantidad_solicitada)::BIGINT AS unidades,
       sum(cantidad_solicitada::BIGINT * costo_unitario_compra)::DOUBLE / unidades AS costo_medio
FROM detalle_ordenes_compra
JOIN ordenes_compra USING (orden_id)
WHERE estado IN ('Parcialmente Recibida', 'Completamente Recibida') AND fecha_emision IS NOT NULL
  AND medicamento_id IS NOT NULL AND costo_unitario_compra IS NOT NULL AND cantidad_solicitada > 0
GROUP BY medicamento_id
