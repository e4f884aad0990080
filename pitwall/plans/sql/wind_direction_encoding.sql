-- Wind direction as sine and cosine of its angle; rainfall as 0/1.
SELECT race_year, race_location, session_type, Time, WindDirection,
       sin(radians(WindDirection)) AS wind_direction_sin, cos(radians(WindDirection)) AS wind_direction_cos,
       CAST(coalesce(Rainfall, false) AS INTEGER) AS rainfall
FROM weather_samples
