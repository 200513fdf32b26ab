SELECT DISTINCT documento, tipodoc, nrocuota, fepago IS NULL OR fepago::DATE > fevence AS atrasada,
       year(fevence) = 2009 AS held_out
FROM cronograma
WHERE year(fevence) <= 2009
