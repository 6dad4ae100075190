, paths AS (
    SELECT path FROM landed_files WHERE path LIKE 'listings/%.csv'
    UNION
    SELECT source_file FROM listing_rows
)
SELECT p.path,
    CASE WHEN NOT EXISTS (FROM listing_rows r WHERE r.source_file = p.path) THEN 'no_rows'
         WHEN NOT EXISTS (FROM landed_files f WHERE f.path = p.path) THEN 'not_in_manifest'
         ELSE 'loaded' END,
    (SELECT f.bytes FROM landed_files f WHERE f.path = p.path),
    (SELECT count(*) FROM listing_rows r WHERE r.source_file = p.path),
    (SELECT count(DISTINCT listing_id) FROM listing_rows r WHERE r.source_file = p.path),
    (SELECT min(loaded_at) FROM listing_rows r WHERE r.source_file = p.path),
    (SELECT max(loaded_at) FROM listing_rows r WHERE r.source_file = p.path)
FROM paths p
