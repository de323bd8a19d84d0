-- uses: decoded_messages
WITH RECURSIVE deaths AS (
    SELECT DISTINCT group_id, node_id, date_trunc('second', arrival_ts) AS moment
    FROM decoded_messages WHERE route = 'NDEATH'
), linked AS (
    SELECT group_id, a.node_id, b.node_id AS other
    FROM deaths a JOIN deaths b USING (group_id, moment)
    WHERE a.node_id != b.node_id
    GROUP BY ALL HAVING count(*) >= 2
), reached AS (
    FROM linked
    UNION
    SELECT r.group_id, r.node_id, l.other
    FROM reached r JOIN linked l ON l.group_id = r.group_id AND l.node_id = r.other
)
SELECT group_id, node_id, min(other) AS leader, count(*) AS members, links
FROM reached
JOIN (SELECT group_id, node_id, count(*) AS links FROM linked GROUP BY ALL)
USING (group_id, node_id)
GROUP BY ALL
