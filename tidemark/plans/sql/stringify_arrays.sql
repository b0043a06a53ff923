-- tags as compact JSON text.
SELECT rcid, range_start, page_no, pos, CAST(to_json(tags) AS VARCHAR) AS tags FROM changes
