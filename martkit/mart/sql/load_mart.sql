WITH customers AS (
    SELECT DISTINCT upper(rtrim(c.cliente, ' ')) AS idcliente
    FROM cliente c
    JOIN zona z USING (zona)
    JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
    WHERE length(c.nombre) <= 50 AND length(k.descripcion) <= 50
      AND length(z.descripcion) <= 50 AND length(t.descripcion) <= 50
), products AS (
    SELECT p.producto AS idproducto
    FROM producto p
    JOIN marca b USING (marca)
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
    WHERE length(p.descripcion) <= 50 AND length(b.descripcion) <= 50
      AND length(l.descripcion) <= 50 AND length(s.descripcion) <= 50
), sellers AS (
    SELECT personal AS idpersonal
    FROM personal
    JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
    WHERE length(nombre) <= 50 AND length(descripcion) <= 50
), sizes (dimension, total) AS (
    SELECT 'dimcliente', count(*) FROM customers
    UNION ALL SELECT 'dimproducto', count(*) FROM products
    UNION ALL SELECT 'dimorganizacion', count(*) FROM sellers
    UNION ALL SELECT 'dimtiempo', count(DISTINCT fecha::DATE)
        FROM (SELECT fecha FROM documento UNION ALL SELECT fepago FROM cronograma)
    UNION ALL SELECT 'dimeficiencia', count(DISTINCT fechaentrega::DATE - fechaprogramada::DATE)
        FROM documento
    UNION ALL SELECT 'dimsatisfaccion', count(DISTINCT satisfaccion)
        FROM documento WHERE satisfaccion BETWEEN 0 AND 255
)
SELECT 1 AS corrida, dimension, total AS insertadas, total FROM sizes
UNION ALL SELECT 2, dimension, 0, total FROM sizes
