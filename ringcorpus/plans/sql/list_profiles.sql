-- Listing requests served as pages of profiles in url order.
WITH numbered AS (
    SELECT url, name, row_number() OVER (ORDER BY url) AS gpos FROM athlete_profiles
), requests AS (
    SELECT req_id, coalesce(page_limit, 20) AS lim, coalesce(page_skip, 0) AS skip
    FROM api_requests WHERE route = '/fighters'
)
SELECT r.req_id, CAST(p.gpos - r.skip AS INTEGER) AS pos, p.url, p.name
FROM requests r JOIN numbered p
  ON p.gpos > r.skip AND (r.lim = 0 OR p.gpos <= r.skip + r.lim)
