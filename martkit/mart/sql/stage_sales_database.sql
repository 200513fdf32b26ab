WITH stored (tabla, cells) AS (
    SELECT 'documento', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM documento
    UNION ALL SELECT 'detadoc', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM detadoc
    UNION ALL SELECT 'cronograma', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM cronograma
    UNION ALL SELECT 'cliente', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM cliente
    UNION ALL SELECT 'producto', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM producto
    UNION ALL SELECT 'personal', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM personal
    UNION ALL SELECT 'marca', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM marca
    UNION ALL SELECT 'zona', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM zona
    UNION ALL SELECT 'multitabla', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM multitabla
)
SELECT tabla, count(*) AS filas, count(DISTINCT cells) AS filas_distintas,
       sum(len(cells) - list_count(cells))::BIGINT AS nulos
FROM stored
GROUP BY tabla
