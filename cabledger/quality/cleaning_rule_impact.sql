WITH verdicts AS (
    SELECT file_month, total_amount, [
        reason IS DISTINCT FROM 'incomplete',
        (fare_amount >= 0 AND total_amount >= 0) IS TRUE,
        (trip_distance BETWEEN 0 AND 500) IS TRUE,
        (passenger_count > 0) IS TRUE,
        (strftime(pickup_datetime, '%Y-%m') = file_month) IS TRUE,
        (trip_duration_minutes > 0 AND trip_duration_minutes < 480) IS TRUE,
        (cost_per_mile < 100) IS TRUE
    ] AS met
    FROM landed
)
SELECT file_month, rule, count(*) FILTER (NOT holds) AS rows_broken,
       count(*) FILTER (NOT holds AND rules_met = 6) AS rows_only,
       coalesce(sum(total_amount) FILTER (NOT holds AND rules_met = 6 AND NOT isnan(total_amount)), 0)
           AS revenue_only
FROM (
    SELECT *, list_sum(met::INTEGER[]) AS rules_met, unnest(met) AS holds,
           unnest(['incomplete', 'negative_amount', 'distance', 'passengers', 'wrong_month',
                   'duration', 'cost_per_mile']) AS rule
    FROM verdicts
)
GROUP BY ALL
