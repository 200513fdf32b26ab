SELECT organizacion_id,
       CASE
           WHEN fecha_vencimiento < DATE '2025-01-01' THEN 'VENCIDO'
           ELSE coalesce(strftime(fecha_vencimiento, '%Y-%m'), 'SIN FECHA')
       END AS vencimiento,
       count(DISTINCT lote_id) AS lotes,
       sum(cantidad_actual)::BIGINT AS unidades,
       sum(if(estado = 'Disponible', cantidad_actual, 0))::BIGINT AS disponibles,
       coalesce(sum(cantidad_actual * costo_unitario_ultima_compra), 0)::DECIMAL(33, 2) AS valor,
       sum(if(costo_unitario_ultima_compra IS NULL, cantidad_actual, 0))::BIGINT AS sin_costo
FROM stock
LEFT JOIN lotes USING (lote_id)
LEFT JOIN medicamentos USING (medicamento_id)
WHERE organizacion_id IS NOT NULL AND cantidad_actual > 0
GROUP BY ALL
