SELECT DISTINCT p.part_key
FROM stg_parts p
WHERE p.part_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_lineitems l WHERE l.part_key = p.part_key)
