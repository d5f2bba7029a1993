-- Dated bronze rows in which the exact forms of error codes and negative values are null.
SELECT * REPLACE (
    if(no2 >= 0 AND no2 <> 9999, exact_no2, NULL) AS exact_no2,
    if(o3 >= 0 AND o3 <> 9999, exact_o3, NULL) AS exact_o3,
    if(pm10 >= 0 AND pm10 <> 9999, exact_pm10, NULL) AS exact_pm10,
    if(so2 >= 0 AND so2 <> 9999, exact_so2, NULL) AS exact_so2)
FROM ${dated_readings}
