-- The band of the enclosing row's "pm25": its place on the scale is the number of upper bounds that it exceeds.
if(pm25 IS NULL, 'Sin Datos',
   ['Excelente', 'Buena', 'Moderada', 'Pobre', 'Muy Pobre', 'Peligrosa'][
       1 + len([bound FOR bound IN [5, 10, 15, 25, 35] IF pm25 > bound])])
