-- uses: reply_ancestors
SELECT reached.id,
       CASE WHEN bool_or(starts_with(reached.parent_id, 't3_')) THEN 'rooted'
            WHEN count(parent.id) = count(*) THEN 'cycle'
            ELSE 'orphan' END AS status,
       max(ancestor) FILTER (starts_with(reached.parent_id, 't3_')) AS root_id,
       CASE WHEN root_id IS NOT NULL THEN count(*)::INT END AS depth
FROM reply_ancestors reached LEFT JOIN reply_nodes parent ON reached.parent_id = 't1_' || parent.id
GROUP BY reached.id
