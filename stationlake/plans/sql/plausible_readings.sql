-- Dated bronze rows in which the values outside their plausible range are null.
SELECT * REPLACE (
    if(no2 BETWEEN 0 AND 500, no2, NULL) AS no2, if(no2 BETWEEN 0 AND 500, exact_no2, NULL) AS exact_no2,
    if(o3 BETWEEN 0 AND 500, o3, NULL) AS o3, if(o3 BETWEEN 0 AND 500, exact_o3, NULL) AS exact_o3,
    if(pm10 BETWEEN 0 AND 600, pm10, NULL) AS pm10, if(pm10 BETWEEN 0 AND 600, exact_pm10, NULL) AS exact_pm10,
    if(pm25 BETWEEN 0 AND 500, pm25, NULL) AS pm25, if(pm25 BETWEEN 0 AND 500, exact_pm25, NULL) AS exact_pm25)
FROM ${dated_readings}
