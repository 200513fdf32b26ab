SELECT row_number() OVER (ORDER BY idfecha) AS keytiempo,
       year(idfecha)::INT AS anual,
       anual || if(month(idfecha) <= 6, '-S1', '-S2') AS semestre,
       anual || '-T' || quarter(idfecha) AS trimestre,
       monthname(idfecha) AS mes, dayname(idfecha) AS diasemana, idfecha
FROM (SELECT fecha::DATE AS idfecha FROM documento UNION SELECT fepago::DATE FROM cronograma)
WHERE idfecha IS NOT NULL
