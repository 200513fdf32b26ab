WITH seen (idfecha, arrived) AS (
    SELECT fecha::DATE, fechacarga FROM documento
    UNION ALL
    SELECT fepago::DATE, fepago FROM cronograma
), dates AS (
    SELECT idfecha, if(year(min(arrived)) < 2009, 1, 2) AS carga
    FROM seen
    WHERE idfecha IS NOT NULL
    GROUP BY idfecha
)
SELECT row_number() OVER (ORDER BY carga, idfecha) AS keytiempo,
       year(idfecha)::INT AS anual,
       anual || if(month(idfecha) <= 6, '-S1', '-S2') AS semestre,
       anual || '-T' || quarter(idfecha) AS trimestre,
       monthname(idfecha) AS mes, dayname(idfecha) AS diasemana, idfecha, carga
FROM dates
