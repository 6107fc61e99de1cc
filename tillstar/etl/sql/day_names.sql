-- The shop's standard weekday names.
SELECT position::INT AS day_of_week, day_name
FROM unnest(['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'])
     WITH ORDINALITY AS listed(day_name, position)
