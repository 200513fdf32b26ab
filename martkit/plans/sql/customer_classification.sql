SELECT c.nombre AS cliente, z.descripcion AS zona, c.cliente AS idcliente,
       CASE lower(rtrim(c.calificacion, ' '))
           WHEN 'a' THEN 'OPTIMO' WHEN 'b' THEN 'BUENA' ELSE 'NORMAL'
       END AS calificacion,
       c.tipocliente
FROM cliente c
JOIN zona z USING (zona)
WHERE c.tipocliente IN (SELECT valor FROM multitabla WHERE tipo = '01')
