SELECT *, row_number() OVER ranking AS revenue_rank,
       sum(revenue_cents) OVER ranking / nullif(sum(revenue_cents) OVER (), 0) AS cumulative_share,
       5 * (sum(revenue_cents) OVER ranking - revenue_cents) < 4 * sum(revenue_cents) OVER ()
           AS is_core
FROM (
    SELECT pu_location_id, do_location_id, count(*) AS trips,
           sum(round(total_amount * 100))::BIGINT AS revenue_cents
    FROM routed GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue_cents DESC, pu_location_id, do_location_id)
