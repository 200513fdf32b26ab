WITH answers AS (
    SELECT DISTINCT *, fechaentrega::DATE - fechaprogramada::DATE AS delay
    FROM documento
    WHERE fecha IS NOT NULL AND satisfaccion BETWEEN 0 AND 10
), graded AS (
    SELECT year(fecha) || if(month(fecha) <= 6, '-S1', '-S2') AS semestre, satisfaccion,
           unnest(['TODOS', CASE
               WHEN delay IS NULL THEN 'SIN PLAZO' WHEN delay <= 0 THEN 'BUENO'
               WHEN delay <= 2 THEN 'REGULAR' WHEN delay <= 5 THEN 'MALO' ELSE 'MUY MALO'
           END]) AS tipoplazo
    FROM answers
)
SELECT semestre, tipoplazo,
       count(*) FILTER (satisfaccion < 7) AS detractores,
       count(*) FILTER (satisfaccion IN (7, 8)) AS regulares,
       count(*) FILTER (satisfaccion > 8) AS promotores,
       100 * (promotores - detractores) / count(*) AS puntaje
FROM graded
GROUP BY semestre, tipoplazo
