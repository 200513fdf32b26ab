WITH children (relacion, parent, code, kind) AS (
    SELECT 'detadoc.documento', 'documento', documento, tipodoc FROM detadoc
    UNION ALL SELECT 'cronograma.documento', 'documento', documento, tipodoc FROM cronograma
    UNION ALL SELECT 'detadoc.producto', 'producto', producto, '' FROM detadoc
    UNION ALL SELECT 'documento.cliente', 'cliente', cliente, '' FROM documento
    UNION ALL SELECT 'documento.personal', 'personal', personal, '' FROM documento
    UNION ALL SELECT 'cliente.zona', 'zona', zona, '' FROM cliente
    UNION ALL SELECT 'producto.marca', 'marca', marca, '' FROM producto
    UNION ALL SELECT 'cliente.tipocliente', 'multitabla', tipocliente, '01' FROM cliente
    UNION ALL SELECT 'zona.idciudad', 'multitabla', idciudad, 'CIUDAD' FROM zona
    UNION ALL SELECT 'personal.idtienda', 'multitabla', idtienda, 'TIENDA' FROM personal
    UNION ALL SELECT 'marca.linea', 'multitabla', linea, 'LINEA' FROM marca
    UNION ALL SELECT 'marca.proveedor', 'multitabla', proveedor, 'PROVEEDOR' FROM marca
), parents (parent, code, kind) AS (
    SELECT 'documento', documento, tipodoc FROM documento
    UNION SELECT 'producto', producto, '' FROM producto
    UNION SELECT 'cliente', cliente, '' FROM cliente
    UNION SELECT 'personal', personal, '' FROM personal
    UNION SELECT 'zona', zona, '' FROM zona
    UNION SELECT 'marca', marca, '' FROM marca
    UNION SELECT 'multitabla', valor, tipo FROM multitabla
)
SELECT relacion, count(*) AS filas, count(*) - count(c.code) AS nulas,
       count(c.code) - count(p.code) AS huerfanas
FROM children c
LEFT JOIN parents p ON p.parent = c.parent AND p.code = c.code AND p.kind = c.kind
GROUP BY relacion
