WITH named (dimension, origen, texts) AS (
    SELECT 'dimcliente', c.cliente, MAP {
        'cliente': c.nombre, 'tipocliente': k.descripcion, 'zona': z.descripcion,
        'ciudad': t.descripcion
    }
    FROM cliente c
    JOIN zona z USING (zona)
    JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
    UNION ALL
    SELECT 'dimproducto', p.producto, MAP {
        'producto': p.descripcion, 'marca': b.descripcion, 'linea': l.descripcion,
        'proveedor': s.descripcion
    }
    FROM producto p
    JOIN marca b USING (marca)
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    UNION ALL
    SELECT 'dimorganizacion', personal, MAP {'sectorista': nombre, 'sucursal': descripcion}
    FROM personal
    JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
), sales AS (
    SELECT documento || '/' || tipodoc AS origen, * FROM documento
), tested (dimension, origen, reglas) AS (
    SELECT dimension, origen, array_to_string([
        CASE
            WHEN entry.value IS NULL THEN entry.key || ':not_null'
            WHEN length(entry.value) > 50 THEN entry.key || ':max_length'
        END
        FOR entry IN map_entries(texts)
    ], ',')
    FROM named
    UNION ALL SELECT 'dimtiempo', origen, 'idfecha:not_null' FROM sales WHERE fecha IS NULL
    UNION ALL SELECT 'dimeficiencia', origen, 'idplazo:not_null'
        FROM sales WHERE fechaprogramada IS NULL OR fechaentrega IS NULL
    UNION ALL SELECT 'dimsatisfaccion', NULL, 'idvalor:not_null'
        FROM sales WHERE satisfaccion IS NULL
    UNION ALL SELECT 'dimsatisfaccion', origen, 'idvalor:range'
        FROM sales WHERE satisfaccion NOT BETWEEN 0 AND 255
)
SELECT dimension, origen, reglas, count(*) AS filas
FROM tested
WHERE reglas <> ''
GROUP BY ALL
