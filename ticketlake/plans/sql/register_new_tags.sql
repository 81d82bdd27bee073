SELECT CAST(tag_key AS INTEGER) AS tag_key, tag_name, is_new FROM all_tags
