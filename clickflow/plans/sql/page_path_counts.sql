-- Page views and distinct visitors per page path and page name.
SELECT properties.path AS path, properties.page AS page, count(*) AS views, count(DISTINCT anonymousId) AS visitors
FROM click_events WHERE type = 'page' GROUP BY ALL
