-- The band of the enclosing row's "no2": its place on the scale is the number of upper bounds that it exceeds.
if(no2 IS NULL, 'Sin Datos',
   ['Excelente', 'Buena', 'Moderada', 'Pobre', 'Peligrosa'][
       1 + len([bound FOR bound IN [10, 25, 40, 50] IF no2 > bound])])
