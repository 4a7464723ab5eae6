-- uses: distinct_lines
SELECT project, local_date,
       count(*) FILTER (type = 0) AS shipment_lines, count(*) FILTER (type = 1) AS return_lines,
       sum(if(type = 0, qty, 0))::BIGINT AS shipped_units,
       sum(if(type = 1, qty, 0))::BIGINT AS returned_units,
       sum(signed_qty)::BIGINT AS net_units
FROM distinct_lines
GROUP BY project, local_date
