WITH sales AS (
    SELECT DISTINCT documento, tipodoc, cliente, fecha::DATE AS sold, fechaentrega::DATE AS delivered
    FROM documento WHERE cliente IS NOT NULL AND fecha IS NOT NULL
), instalments AS (
    SELECT * FROM (SELECT DISTINCT * FROM cronograma) JOIN sales USING (documento, tipodoc)
), pairs AS (
    SELECT s.documento, s.tipodoc, i.importe, i.fevence, least(s.delivered, i.fepago::DATE) AS last_shared
    FROM sales s JOIN instalments i ON s.cliente = i.cliente AND (s.documento, s.tipodoc) <> (i.documento, i.tipodoc)
    WHERE greatest(s.sold, i.sold) <= least(s.delivered, i.fepago::DATE)
)
SELECT documento, tipodoc, cliente, count(last_shared) AS cuotas,
       coalesce(sum(importe), 0)::DECIMAL(29, 4) AS importe, count(*) FILTER (last_shared > fevence) AS vencidas
FROM sales LEFT JOIN pairs USING (documento, tipodoc)
WHERE delivered IS NOT NULL
GROUP BY ALL
