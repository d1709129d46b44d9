-- Every visitor is linked, both ways, to the smallest visitor of each of their sessions.
WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id, min(user_id) OVER (PARTITION BY session_id) AS smallest
    FROM web_events
    WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT unnest([user_id, smallest]) AS user_id, unnest([smallest, user_id]) AS other FROM seen
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM seen GROUP BY user_id HAVING min(smallest) = user_id
    UNION
    SELECT other, reached FROM reach JOIN links USING (user_id) WHERE reached < other
), identities AS (
    SELECT user_id, min(reached) AS identity_id FROM reach GROUP BY user_id
), sizes AS (
    SELECT identity_id, count(DISTINCT user_id) AS group_size, count(DISTINCT session_id) AS group_sessions
    FROM identities JOIN seen USING (user_id)
    GROUP BY identity_id
)
SELECT user_id, identity_id, group_size, group_sessions FROM identities JOIN sizes USING (identity_id)
