-- uses: latest_commissions
WITH booked AS (
    SELECT store_name, coalesce(final_commission, 0) AS amount,
           strftime(created_at, '%Y%m') AS created, strftime(updated_at, '%Y%m') AS updated,
           if(created = '202203', created, updated) AS month_before,
           if(created = '202204', created, updated) AS month_after
    FROM latest_commissions
), open_books AS (
    SELECT store_name, month_before AS yearmonth, sum(amount) AS amount_before,
           count(*) FILTER (month_before <> month_after) AS leaving
    FROM booked
    GROUP BY ALL
), closed_books AS (
    SELECT store_name, month_after AS yearmonth, sum(amount) AS amount_after,
           count(*) FILTER (month_before <> month_after) AS arriving
    FROM booked
    GROUP BY ALL
)
SELECT store_name, yearmonth,
       coalesce(amount_before, 0)::DECIMAL(18, 4) AS commission_before,
       coalesce(amount_after, 0)::DECIMAL(18, 4) AS commission_after,
       (commission_after - commission_before)::DECIMAL(18, 4) AS delta,
       coalesce(leaving, 0) AS moved_out, coalesce(arriving, 0) AS moved_in
FROM open_books FULL JOIN closed_books USING (store_name, yearmonth)
