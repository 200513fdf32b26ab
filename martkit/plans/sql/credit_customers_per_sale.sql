SELECT cliente, cliente AS nombre, saldo, calificacion, credito
FROM documento
JOIN cliente USING (cliente)
WHERE credito AND saldo > 0
