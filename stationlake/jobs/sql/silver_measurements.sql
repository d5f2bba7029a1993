WITH source AS ${dated_readings}
SELECT id_estacion, fiwareid AS fiware_id, nombre AS nombre_estacion, 'Valencia' AS ciudad,
       no2, pm10, pm25, so2, o3, co, calidad_am AS estado_calidad_aire, direccion, tipozona AS tipo_zona,
       tipoemisio AS tipo_emision, parametros AS parametros_medidos, mediciones AS mediciones_texto,
       lat AS latitud, lon AS longitud, fecha_carg AS fecha_hora_medicion
FROM ${located_readings}
