-- Each review text that holds an ampersand, with its HTML entities decoded.
WITH glyphs AS (
    SELECT entity,
           coalesce(array_to_string(list_transform(code_points, lambda c: chr(c)), ''), '') AS glyph
    FROM html_entities
), pieces AS (
    SELECT text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT DISTINCT text, string_split(text, '&') AS parts FROM reviews WHERE text LIKE '%&%')
), numbered AS (
    SELECT text, piece_no,
           regexp_extract(piece, '^#([0-9]+|[xX][0-9a-fA-F]+);?') AS written,
           try_cast(replace(lower(trim(written, '#;')), 'x', '0x') AS BIGINT) AS code
    FROM pieces
    WHERE written <> ''
), readings AS (
    SELECT text, piece_no, written,
           CASE WHEN code IS NULL OR code > 1114111 OR code BETWEEN 55296 AND 57343 THEN chr(65533)
                WHEN code BETWEEN 64976 AND 65007 OR code % 65536 >= 65534 THEN ''
                ELSE coalesce(glyph, chr(code::INTEGER)) END AS glyph
    FROM numbered LEFT JOIN glyphs ON entity = '#' || code
    UNION ALL
    SELECT text, piece_no, written, glyph
    FROM (SELECT text, piece_no, left(piece, unnest(range(2, 34))) AS written FROM pieces)
    JOIN glyphs ON entity = written
), longest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY text, piece_no ORDER BY length(written) DESC) = 1
)
SELECT text,
       string_agg(
           CASE WHEN piece_no = 1 THEN piece
                ELSE coalesce(glyph || substr(piece, length(written) + 1), '&' || piece) END,
           '' ORDER BY piece_no) AS decoded
FROM pieces LEFT JOIN longest USING (text, piece_no)
GROUP BY text
