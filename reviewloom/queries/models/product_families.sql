WITH RECURSIVE links AS (
    SELECT asin AS member_id, parent_asin AS other_id FROM reviews
    UNION
    SELECT parent_asin, asin FROM reviews
), relatives AS (
    SELECT member_id, member_id AS relative_id FROM links WHERE member_id <> ''
    UNION
    SELECT relatives.member_id, other_id
    FROM relatives JOIN links ON links.member_id = relative_id
    WHERE other_id <> ''
)
SELECT member_id, min(relative_id) AS family_id, count(DISTINCT relative_id) AS family_size
FROM relatives
GROUP BY member_id
