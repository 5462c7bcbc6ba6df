SELECT
    row_number() OVER (ORDER BY min(c.classroom_id)) AS classroom_id,
    room_number,
    arg_min(c.capacity, c.classroom_id) AS capacity
FROM classroom c
WHERE c.capacity > 0 AND length(room_number) <= 20
GROUP BY room_number
