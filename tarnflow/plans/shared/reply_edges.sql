-- uses: reply_nodes
SELECT DISTINCT reply.author AS source, parent.author AS target
FROM reply_nodes reply JOIN reply_nodes parent ON reply.parent_id = 't1_' || parent.id
WHERE reply.author <> parent.author
