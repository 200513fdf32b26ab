SELECT row_number() OVER (ORDER BY plazo) AS keyeficiencia,
       CASE
           WHEN plazo <= 0 THEN 'BUENO' WHEN plazo <= 2 THEN 'REGULAR'
           WHEN plazo <= 5 THEN 'MALO' ELSE 'MUY MALO'
       END AS tipoplazo,
       plazo, plazo AS idplazo
FROM (SELECT DISTINCT (fechaentrega::DATE - fechaprogramada::DATE)::INT AS plazo FROM documento)
WHERE plazo IS NOT NULL
