-- uses: order_status_history
WITH ways AS (
    SELECT project, this.status, next.status AS next_status, count(*) AS moves,
           list_sort(list((epoch_us(this.valid_to) - epoch_us(this.valid_from)) // 60000000)) AS minutes
    FROM order_status_history this JOIN order_status_history next USING (project, entity_id)
    WHERE next.step = this.step + 1
    GROUP BY ALL
)
SELECT project, status, next_status, moves,
       moves / sum(moves) OVER (PARTITION BY project, status) AS share,
       minutes[(moves + 1) // 2] AS median_minutes, minutes[(9 * moves + 9) // 10] AS p90_minutes
FROM ways
