SELECT dimension, dimension_value, count(*) AS head_count, sum(salary) AS total_salary, avg(salary) AS avg_salary,
    min(salary) AS min_salary, max(salary) AS max_salary
FROM (
    SELECT salary, unnest(['department', 'location', 'job_title']) AS dimension,
        unnest([department, location, job_title]) AS dimension_value
    FROM {{staff_records}}
)
GROUP BY ALL
