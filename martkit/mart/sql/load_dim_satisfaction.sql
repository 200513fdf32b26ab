SELECT row_number() OVER (ORDER BY valor) AS keysatisfaccion,
       CASE
           WHEN valor <= 6 THEN 'DETRACTORES' WHEN valor <= 8 THEN 'REGULARES' ELSE 'PROMOTORES'
       END AS nps,
       valor, valor AS idvalor
FROM (SELECT DISTINCT satisfaccion AS valor FROM documento)
WHERE valor BETWEEN 0 AND 255
