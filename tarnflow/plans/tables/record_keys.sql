SELECT write_id,
       CASE WHEN id <> '' OR author <> '' THEN
           'id:' || coalesce(CASE WHEN id = '' THEN '__empty__' END, id, '__null__') ||
           ',author:' || coalesce(CASE WHEN author = '' THEN '__empty__' END, author, '__null__')
       END AS record_key,
       'subreddit=' || coalesce(nullif(subreddit, ''), '__HIVE_DEFAULT_PARTITION__') || '/batch_no=' || batch_no
           AS partition_path,
       record_key IS NOT NULL AS key_valid
FROM post_batches
