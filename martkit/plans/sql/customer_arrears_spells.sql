WITH overdue AS (
    SELECT cliente, coalesce(importe, 0) AS importe, fevence + 1 AS since,
           coalesce(fepago::DATE, DATE '99999-01-01') AS until
    FROM (SELECT DISTINCT * FROM cronograma)
    JOIN (SELECT DISTINCT documento, tipodoc, cliente FROM documento) USING (documento, tipodoc)
    WHERE cliente IS NOT NULL AND since <= until
), days AS (
    SELECT cliente, since AS day FROM overdue
    UNION
    SELECT cliente, until + 1 FROM overdue
), levels AS (
    SELECT cliente, day, count(*) AS n, sum(importe) AS amount, max(until) AS until,
           count(*) FILTER (since = day) AS begun
    FROM days JOIN overdue USING (cliente)
    WHERE day BETWEEN since AND until
    GROUP BY cliente, day
), openings AS (
    SELECT cliente, day AS desde
    FROM levels l
    WHERE NOT EXISTS (FROM overdue o WHERE o.cliente = l.cliente AND l.day - 1 BETWEEN o.since AND o.until)
)
SELECT l.cliente, desde, nullif(max(until), DATE '99999-01-01') AS hasta, sum(begun)::BIGINT AS cuotas,
       max(n) AS cuotas_maximo, max(amount)::DECIMAL(29, 4) AS importe_maximo
FROM levels l ASOF JOIN openings o ON l.cliente = o.cliente AND l.day >= o.desde
GROUP BY l.cliente, desde
