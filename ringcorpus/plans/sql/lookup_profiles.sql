-- Exact url lookups of profile requests.
SELECT r.req_id, r.url, p.url IS NOT NULL AS found, p.name, p.weight_class, p.country, p.updated_at
FROM api_requests r LEFT JOIN athlete_profiles p ON p.url = r.url
WHERE r.route = '/fighter' AND r.url IS NOT NULL
