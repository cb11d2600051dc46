-- Distributions whose minimum TLS protocol is not TLSv1.2_2021.
SELECT id, min_tls AS old_value, 'TLSv1.2_2021' AS new_value FROM distributions
WHERE min_tls IS DISTINCT FROM 'TLSv1.2_2021'
