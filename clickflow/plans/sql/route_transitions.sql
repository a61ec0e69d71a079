-- In-app navigation counts from one route to another.
SELECT properties.properties.routeName AS route_from, properties.properties."to" AS route_to,
       count(*) AS transitions, count(DISTINCT anonymousId) AS visitors
FROM click_events WHERE properties.properties IS NOT NULL GROUP BY ALL
