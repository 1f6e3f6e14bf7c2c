-- How many minutes each branch is staffed, and by how many people, per month and hour of the day.
-- An example of a query of your own: laborcost daily --mart staffing_by_hour --mart-query staffing_by_hour.sql
WITH timed AS (
    SELECT employee_id, work_date, split(trim(checkin), ':') AS checkin, split(trim(checkout), ':') AS checkout
    FROM {timesheets}
    WHERE checkin RLIKE r'\A *(([01]?[0-9]|2[0-3])(:[0-5][0-9]){2}|24:00:00) *\z'
        AND checkout RLIKE r'\A *(([01]?[0-9]|2[0-3])(:[0-5][0-9]){2}|24:00:00) *\z'
),
shifts AS (
    SELECT branch_id, employee_id, work_date,
        int(checkin[0]) * 60 + int(checkin[1]) AS first_minute,
        int(checkout[0]) * 60 + int(checkout[1]) AS end_minute
    FROM timed JOIN {employees} USING (employee_id)
    WHERE branch_id IS NOT NULL AND join_date <= work_date AND (resign_date IS NULL OR work_date < resign_date)
),
shift_hours AS (
    SELECT *, explode(if(first_minute < end_minute, sequence(first_minute div 60, (end_minute - 1) div 60), NULL)) AS hour
    FROM shifts
)
SELECT branch_id, year(work_date) AS year, month(work_date) AS month, int(hour) AS hour_of_day,
    sum(least(end_minute, hour * 60 + 60) - greatest(first_minute, hour * 60)) AS staffed_minutes,
    count(DISTINCT employee_id) AS employee_count
FROM shift_hours
GROUP BY ALL
