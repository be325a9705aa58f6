-- uses: forum_objects
-- The previews whose every level is null or of the declared kind.
SELECT place, kafka_partition, kafka_offset, id, preview
FROM forum_objects
WHERE topic = 'posts' AND json_type(preview) = 'OBJECT'
  AND json_type(preview, '$.*') <@ ['ARRAY', 'NULL']
  AND json_type(preview, '$.*[*]') <@ ['OBJECT', 'NULL']
  AND json_type(preview, '$.*[*].*') <@ ['OBJECT', 'NULL']
