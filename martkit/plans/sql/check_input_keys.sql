WITH keyed (tabla, parts, content) AS (
    SELECT 'documento', [documento, tipodoc], t::VARCHAR FROM documento t
    UNION ALL SELECT 'cronograma', [documento, tipodoc, nrocuota::VARCHAR], t::VARCHAR
        FROM cronograma t
    UNION ALL SELECT 'cliente', [cliente, fechacarga::VARCHAR], t::VARCHAR FROM cliente t
    UNION ALL SELECT 'producto', [producto], t::VARCHAR FROM producto t
    UNION ALL SELECT 'personal', [personal], t::VARCHAR FROM personal t
    UNION ALL SELECT 'marca', [marca], t::VARCHAR FROM marca t
    UNION ALL SELECT 'zona', [zona], t::VARCHAR FROM zona t
    UNION ALL SELECT 'multitabla', [tipo, valor], t::VARCHAR FROM multitabla t
    UNION ALL SELECT 'personal_hospital', [personal_id::VARCHAR], t::VARCHAR
        FROM personal_hospital t
    UNION ALL SELECT 'ordenes_compra', [orden_id::VARCHAR], t::VARCHAR FROM ordenes_compra t
    UNION ALL SELECT 'detalle_ordenes_compra', [detalle_orden_id::VARCHAR], t::VARCHAR
        FROM detalle_ordenes_compra t
    UNION ALL SELECT 'detadoc_llegadas', [documento, tipodoc, nrolinea::VARCHAR, fechacarga::VARCHAR],
        t::VARCHAR FROM detadoc_llegadas t
    UNION ALL SELECT 'medicamentos', [medicamento_id::VARCHAR], t::VARCHAR FROM medicamentos t
    UNION ALL SELECT 'lotes', [lote_id::VARCHAR], t::VARCHAR FROM lotes t
    UNION ALL SELECT 'stock', [stock_id::VARCHAR], t::VARCHAR FROM stock t
), per_key AS (
    SELECT tabla, list_count(parts) < len(parts) AS keyless, count(*) AS n,
           count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY tabla, parts
)
SELECT tabla, sum(n)::BIGINT AS filas, sum(n - variants)::BIGINT AS copias,
       sum(if(keyless, n, 0))::BIGINT AS sin_clave,
       count(*) FILTER (variants > 1 AND NOT keyless) AS claves_en_conflicto
FROM per_key
GROUP BY tabla
UNION ALL
SELECT 'detadoc', count(*), 0, count(*) FILTER (documento IS NULL OR tipodoc IS NULL), 0 FROM detadoc
