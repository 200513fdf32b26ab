WITH counts AS (
    SELECT count(*) AS offered,
           count(*) FILTER (
               length(p.descripcion) <= 50 AND length(b.descripcion) <= 50
               AND length(l.descripcion) <= 50 AND length(s.descripcion) <= 50
           ) AS good,
           offered - good AS bad
    FROM producto p
    JOIN marca b USING (marca)
    JOIN multitabla l ON l.tipo = 'LINEA' AND l.valor = b.linea
    JOIN multitabla s ON s.tipo = 'PROVEEDOR' AND s.valor = b.proveedor
)
SELECT 1 AS intento, offered AS nuevas, bad AS invalidas, bad = 0 AS aceptada,
       if(bad = 0, good, 0) AS total
FROM counts
UNION ALL SELECT 2, if(bad = 0, 0, good), 0, true, good FROM counts
UNION ALL SELECT 3, bad, bad, bad = 0, good FROM counts
