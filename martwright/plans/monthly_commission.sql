-- uses: latest_commissions
SELECT store_name,
       if(strftime(created_at, '%Y%m') = '202203', '202203', strftime(updated_at, '%Y%m')) AS yearmonth,
       sum(final_commission)::DECIMAL(18, 4) AS commission
FROM latest_commissions
GROUP BY ALL
