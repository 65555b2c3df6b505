month_names AS (
    SELECT unnest(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN',
                   'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC']) AS month_name,
        unnest(range(1, 13)) AS month_no
)
