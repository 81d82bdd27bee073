SELECT n.category_key, n.category_name, n.level, coalesce(o.own, 0) AS own_tickets,
  coalesce((SELECT sum(coalesce(o2.own, 0)) FROM (SELECT t.category_key, t.category_name,
  CASE WHEN w.at_parent IS NULL THEN CAST(len(w.visited) AS INTEGER) END AS level,
  CASE WHEN w.at_parent IS NULL THEN w.at_key END AS root_key,
  CASE WHEN w.at_parent IS NULL THEN array_to_string(list_reverse(w.names), ' > ') END AS path,
  CASE WHEN w.at_parent IS NULL THEN w.visited[2:] END AS ancestor_keys,
  w.at_parent IS NOT NULL AS is_broken
FROM category_tree t JOIN walk_last w ON w.start_key = t.category_key) m LEFT JOIN (SELECT category_key, count(*) AS own FROM fact WHERE category_key IS NOT NULL GROUP BY 1) o2
            ON o2.category_key = m.category_key
            WHERE m.category_key = n.category_key OR (NOT m.is_broken AND list_contains(m.ancestor_keys, n.category_key))), 0) AS rollup_tickets
FROM (SELECT t.category_key, t.category_name,
  CASE WHEN w.at_parent IS NULL THEN CAST(len(w.visited) AS INTEGER) END AS level,
  CASE WHEN w.at_parent IS NULL THEN w.at_key END AS root_key,
  CASE WHEN w.at_parent IS NULL THEN array_to_string(list_reverse(w.names), ' > ') END AS path,
  CASE WHEN w.at_parent IS NULL THEN w.visited[2:] END AS ancestor_keys,
  w.at_parent IS NOT NULL AS is_broken
FROM category_tree t JOIN walk_last w ON w.start_key = t.category_key) n LEFT JOIN (SELECT category_key, count(*) AS own FROM fact WHERE category_key IS NOT NULL GROUP BY 1) o USING (category_key)
