-- Each id of the table `members` with the least id that the table `links` connects it to.
WITH RECURSIVE reached (id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT id, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
)
SELECT id, min(other) AS cluster_id FROM reached GROUP BY id
