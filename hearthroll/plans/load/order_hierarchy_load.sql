WITH clientes AS (
    SELECT c_custkey, struct_pack(c_name, c_mktsegment,
               ubicacion := struct_pack(region := coalesce(r_name, 'S/I'),
                                        nacion := coalesce(n_name, 'S/I'))) AS cliente
    FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
), pedidos AS (
    SELECT o_orderkey, struct_pack(o_orderstatus, o_orderpriority, cliente) AS pedido
    FROM orders LEFT JOIN clientes ON c_custkey = o_custkey
)
SELECT l_orderkey, l_linenumber, l_partkey, l_returnflag, pedido
FROM lineitem LEFT JOIN pedidos ON o_orderkey = l_orderkey
