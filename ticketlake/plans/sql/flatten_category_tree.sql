SELECT t.category_key, t.category_name,
  CASE WHEN w.at_parent IS NULL THEN CAST(len(w.visited) AS INTEGER) END AS level,
  CASE WHEN w.at_parent IS NULL THEN w.at_key END AS root_key,
  CASE WHEN w.at_parent IS NULL THEN array_to_string(list_reverse(w.names), ' > ') END AS path,
  CASE WHEN w.at_parent IS NULL THEN w.visited[2:] END AS ancestor_keys,
  w.at_parent IS NOT NULL AS is_broken
FROM category_tree t JOIN walk_last w ON w.start_key = t.category_key
