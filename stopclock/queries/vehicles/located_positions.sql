-- The positions with usable coordinates.
-- uses: feed_vehicle_positions
SELECT * FROM feed_vehicle_positions
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
