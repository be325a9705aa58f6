-- uses: reply_nodes
-- Each comment paired with itself and with every comment that following its parents reaches.
WITH RECURSIVE reached AS (
    SELECT id, score, id AS ancestor, parent_id FROM reply_nodes
    UNION
    SELECT reached.id, reached.score, parent.id, parent.parent_id
    FROM reached JOIN reply_nodes parent ON reached.parent_id = 't1_' || parent.id
)
SELECT * FROM reached
