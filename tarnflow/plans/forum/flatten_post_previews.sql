-- uses: fitting_previews
SELECT kafka_partition, kafka_offset, p.id, sections.key AS section, entries.key::INT AS entry_no,
       renditions.key AS rendition, attributes.key AS attribute, attributes.value ->> '$' AS attribute_value
FROM fitting_previews p,
     json_each(preview) sections,
     json_each(sections.value) entries,
     json_each(entries.value) renditions,
     json_each(renditions.value) attributes
WHERE renditions.type = 'OBJECT'
