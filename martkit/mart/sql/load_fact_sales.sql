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
)
SELECT documento, tipodoc, idcliente, idproducto, idpersonal, fecha::DATE AS idfecha,
       (fechaentrega::DATE - fechaprogramada::DATE)::INT AS idplazo,
       if(satisfaccion BETWEEN 0 AND 255, satisfaccion, NULL) AS idvalor,
       cantidad, (cantidad * precunit)::DECIMAL(29, 6) AS monto
FROM detadoc
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
LEFT JOIN customers ON idcliente = upper(rtrim(cliente, ' '))
LEFT JOIN products ON idproducto = producto
LEFT JOIN sellers ON idpersonal = personal
