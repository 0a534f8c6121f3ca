SELECT admitted_on, lpad(CAST(day(admitted_on) AS VARCHAR), 2, '0') AS day,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(admitted_on)] AS month,
       CAST(year(admitted_on) AS VARCHAR) AS year,
       lpad(CAST(day(admitted_on) AS VARCHAR), 2, '0') || ' de ' ||
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(admitted_on)] || ' de ' ||
       CAST(year(admitted_on) AS VARCHAR) AS long_date
FROM (SELECT DISTINCT admitted_on FROM episodes WHERE admitted_on IS NOT NULL)
