-- The plausible readings that have a usable position of their own.
WITH source AS ${plausible_readings}
FROM ${located_readings} WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
