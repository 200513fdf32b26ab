WITH movements AS (
    SELECT fecha::DATE AS idfecha, cantidad * precunit AS sold, NULL AS collected
    FROM (SELECT DISTINCT * FROM documento)
    LEFT JOIN detadoc USING (documento, tipodoc)
    UNION ALL
    SELECT fepago::DATE, NULL, importe FROM (SELECT DISTINCT * FROM cronograma)
), days AS (
    SELECT idfecha, coalesce(sum(sold), 0) AS venta,
           coalesce(sum(collected), 0)::DECIMAL(29, 4) AS cobrado
    FROM movements
    WHERE idfecha IS NOT NULL
    GROUP BY idfecha
)
SELECT idfecha,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(idfecha)] AS mes,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado',
        'Domingo'][isodow(idfecha)] AS diasemana,
       venta, cobrado,
       sum(venta) OVER year_to_date AS venta_acumulada,
       (sum(cobrado) OVER year_to_date)::DECIMAL(29, 4) AS cobrado_acumulado
FROM days
WINDOW year_to_date AS (PARTITION BY year(idfecha) ORDER BY idfecha)
