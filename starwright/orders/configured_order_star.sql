SELECT year(o_orderdate) AS order_year, r_name AS region_name, c_mktsegment AS segment,
    c_custkey IS NULL AS unknown_customer, count(*) AS order_count,
    sum(if(isfinite(o_totalprice), o_totalprice, 0)) AS total_price
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
