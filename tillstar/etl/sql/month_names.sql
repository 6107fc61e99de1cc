-- The shop's standard month names.
SELECT position::INT AS month, month_name
FROM unnest(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь',
             'Декабрь']) WITH ORDINALITY AS listed(month_name, position)
