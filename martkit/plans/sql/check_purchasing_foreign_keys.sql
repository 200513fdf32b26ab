WITH links (relacion, id, orphan) AS (
    SELECT 'ordenes_compra.personal_id', personal_id,
           if(personal_id NOT IN (SELECT personal_id FROM personal_hospital), personal_id, NULL)
    FROM ordenes_compra
    UNION ALL
    SELECT 'detalle_ordenes_compra.orden_id', orden_id,
           if(orden_id NOT IN (SELECT orden_id FROM ordenes_compra), orden_id, NULL)
    FROM detalle_ordenes_compra
)
SELECT relacion, count(*) AS filas, count(*) - count(id) AS nulas, count(orphan) AS huerfanas,
       count(DISTINCT orphan) AS claves_huerfanas, min(orphan) AS primera
FROM links
GROUP BY relacion
