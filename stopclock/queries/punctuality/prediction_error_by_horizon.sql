-- uses: revised_predictions
SELECT
    route_id, least(floor(horizon / 300) * 5, 60)::INT AS horizon_min, count(*) AS nb_predictions,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error, sqrt(avg(miss * miss)) AS rms_error
FROM revised_predictions WHERE horizon >= 0 GROUP BY ALL
