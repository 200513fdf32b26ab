WITH labelled AS (
    SELECT documento, tipodoc, cliente, cantidad * precunit AS amount,
           unnest(['mes', 'trimestre', 'semestre', 'anual', 'total']) AS nivel,
           unnest([
               strftime(fecha, '%Y-%m'),
               year(fecha) || '-T' || quarter(fecha),
               year(fecha) || if(month(fecha) <= 6, '-S1', '-S2'),
               year(fecha)::VARCHAR,
               'TOTAL'
           ]) AS periodo
    FROM detadoc
    JOIN (SELECT DISTINCT * FROM documento) USING (documento, tipodoc)
    WHERE fecha IS NOT NULL AND cantidad * precunit IS NOT NULL
)
SELECT nivel, periodo, count(DISTINCT (documento, tipodoc)) AS documentos,
       count(DISTINCT cliente) AS clientes, count(*) AS lineas, sum(amount) AS venta
FROM labelled
GROUP BY nivel, periodo
