-- uses: reply_ancestors
SELECT ancestor AS id,
       count(*) FILTER (below.parent_id = 't1_' || ancestor AND below.id <> ancestor) AS direct_replies,
       count(*) - 1 AS descendants, sum(below.score)::BIGINT AS subtree_score
FROM reply_ancestors reached JOIN reply_nodes below ON reached.id = below.id
GROUP BY ancestor
