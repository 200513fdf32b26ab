WITH tested (dimension, codigo, falta) AS (
    SELECT 'dimcliente', c.cliente, CASE
        WHEN z.zona IS NULL THEN 'zona' WHEN t.valor IS NULL THEN 'ciudad'
        WHEN k.valor IS NULL THEN 'tipocliente'
    END
    FROM cliente c
    LEFT JOIN zona z ON z.zona = c.zona
    LEFT JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    LEFT JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
    UNION ALL
    SELECT 'dimproducto', p.producto, CASE
        WHEN b.marca IS NULL THEN 'marca' WHEN l.valor IS NULL THEN 'linea'
        WHEN s.valor IS NULL THEN 'proveedor'
    END
    FROM producto p
    LEFT JOIN marca b ON b.marca = p.marca
    LEFT JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    LEFT JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    UNION ALL
    SELECT 'dimorganizacion', personal, CASE WHEN valor IS NULL THEN 'tienda' END
    FROM personal
    LEFT JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
)
SELECT dimension, codigo, falta, count(*) AS filas
FROM tested
WHERE falta IS NOT NULL
GROUP BY ALL
