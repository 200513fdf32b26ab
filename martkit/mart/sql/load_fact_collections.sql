WITH customers AS (
    SELECT DISTINCT upper(rtrim(c.cliente, ' ')) AS idcliente
    FROM cliente c
    JOIN zona z USING (zona)
    JOIN multitabla t ON t.tipo = 'CIUDAD' AND t.valor = z.idciudad
    JOIN multitabla k ON k.tipo = '01' AND k.valor = c.tipocliente
    WHERE length(c.nombre) <= 50 AND length(k.descripcion) <= 50
      AND length(z.descripcion) <= 50 AND length(t.descripcion) <= 50
), sellers AS (
    SELECT personal AS idpersonal
    FROM personal
    JOIN multitabla ON tipo = 'TIENDA' AND valor = idtienda
    WHERE length(nombre) <= 50 AND length(descripcion) <= 50
)
SELECT documento, tipodoc, nrocuota, idcliente, idpersonal, fecha::DATE AS idfecha,
       fepago::DATE AS idfechapago, fevence, importe, (fepago::DATE - fevence)::INT AS atraso,
       CASE
           WHEN year(fechacarga) >= 2009 THEN 'inserted'
           WHEN year(fepago) >= 2009 THEN 'updated'
           ELSE 'kept'
       END AS accion
FROM (SELECT DISTINCT * FROM cronograma)
JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
LEFT JOIN customers ON idcliente = upper(rtrim(cliente, ' '))
LEFT JOIN sellers ON idpersonal = personal
