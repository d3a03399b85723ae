-- The strict labels of each combination of rule inputs, by rule set.
-- uses: row_labels
SELECT inputs, map_from_entries(list((rule_set, strict_label))) AS labels
FROM row_labels
GROUP BY inputs
