WITH customers AS (
    SELECT upper(rtrim(c.cliente, ' ')) AS idcliente,
           [c.nombre, k.descripcion, z.descripcion, t.descripcion] AS texts
    FROM cliente c
    JOIN zona z USING (zona)
    JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
), names (dimension, columna, name) AS (
    SELECT 'dimcliente', unnest(['cliente', 'tipocliente', 'zona', 'ciudad']), unnest(texts)
    FROM customers
    UNION ALL
    SELECT 'dimproducto', unnest(['producto', 'marca', 'linea', 'proveedor']),
           unnest([p.descripcion, b.descripcion, l.descripcion, s.descripcion])
    FROM producto p
    JOIN marca b USING (marca)
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    UNION ALL
    SELECT 'dimorganizacion', unnest(['sectorista', 'sucursal']), unnest([nombre, descripcion])
    FROM personal
    JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
)
SELECT dimension, columna, 'not_null' AS regla, count(*) FILTER (name IS NULL) AS violaciones
FROM names GROUP BY ALL
UNION ALL
SELECT dimension, columna, 'max_length', count(*) FILTER (length(name) > 50) FROM names GROUP BY ALL
UNION ALL
SELECT 'dimcliente', 'idcliente', 'unique', count(*) - count(DISTINCT idcliente) FROM customers
UNION ALL
SELECT 'dimtiempo', 'idfecha', 'not_null', count(*) FROM documento WHERE fecha IS NULL
UNION ALL
SELECT 'dimeficiencia', 'idplazo', 'not_null', count(*) FROM documento
WHERE fechaprogramada IS NULL OR fechaentrega IS NULL
UNION ALL
SELECT 'dimsatisfaccion', 'idvalor', 'not_null', count(*) FROM documento WHERE satisfaccion IS NULL
UNION ALL
SELECT 'dimsatisfaccion', 'idvalor', 'range', count(*) FROM documento
WHERE satisfaccion NOT BETWEEN 0 AND 255
