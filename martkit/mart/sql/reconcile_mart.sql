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
), members (dimension, id) AS (
    SELECT 'dimcliente', idcliente FROM customers
    UNION SELECT 'dimproducto', idproducto FROM products
    UNION SELECT 'dimorganizacion', idpersonal FROM sellers
    UNION SELECT 'dimtiempo', fecha::DATE::VARCHAR FROM documento
    UNION SELECT 'dimtiempo', fepago::DATE::VARCHAR FROM cronograma
    UNION SELECT 'dimeficiencia', (fechaentrega::DATE - fechaprogramada::DATE)::VARCHAR
        FROM documento
    UNION SELECT 'dimsatisfaccion', satisfaccion::VARCHAR
        FROM documento WHERE satisfaccion BETWEEN 0 AND 255
), wanted AS (
    SELECT unnest([
               'dimcliente', 'dimproducto', 'dimorganizacion', 'dimtiempo', 'dimeficiencia',
               'dimsatisfaccion'
           ]) AS dimension,
           unnest([
               upper(rtrim(cliente, ' ')), producto, personal, fecha::DATE::VARCHAR,
               (fechaentrega::DATE - fechaprogramada::DATE)::VARCHAR, satisfaccion::VARCHAR
           ]) AS id,
           cantidad * precunit AS amount
    FROM detadoc
    JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
), missed AS (
    SELECT dimension, count(*) AS facts, sum(amount) AS amount
    FROM wanted
    ANTI JOIN members USING (dimension, id)
    GROUP BY dimension
)
SELECT dimension, count(id) AS miembros, 0::BIGINT AS claves_repetidas, 0::BIGINT AS ids_repetidos,
       0::BIGINT AS invalidos, 0::BIGINT AS hechos_huerfanos,
       coalesce(facts, 0) AS hechos_sin_miembro, coalesce(amount, 0) AS venta_sin_miembro
FROM members
LEFT JOIN missed USING (dimension)
GROUP BY dimension, facts, amount
