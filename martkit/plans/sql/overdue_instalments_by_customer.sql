WITH overdue AS (
    SELECT DISTINCT documento, tipodoc, nrocuota, cliente, importe,
           DATE '2009-12-31' - fevence AS days
    FROM cronograma
    JOIN documento USING (documento, tipodoc)
    WHERE days > 0 AND (fepago IS NULL OR fepago::DATE > DATE '2009-12-31')
      AND importe IS NOT NULL AND cliente IS NOT NULL
)
SELECT cliente, count(*) AS cuotas,
       sum(if(days <= 30, importe, 0))::DECIMAL(29, 4) AS hasta_30,
       sum(if(days BETWEEN 31 AND 90, importe, 0))::DECIMAL(29, 4) AS hasta_90,
       sum(if(days > 90, importe, 0))::DECIMAL(29, 4) AS mas_de_90,
       max(days)::INT AS dias_maximo
FROM overdue
GROUP BY cliente
