-- Decodes numeric entities and the named ones that are common in job descriptions.
SELECT detail_id, array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace(
            description_html,
            '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>'
                || '|</?[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>|<![a-z\[][^>]*>',
            '', 'g'),
        '&#?\w+;|&|[^&]+'),
    lambda piece: CASE
        WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
        WHEN regexp_full_match(piece, '&#[xX][0-9a-fA-F]+;') THEN chr(('0x' || piece[4:-2])::INT)
        ELSE coalesce(MAP {'&amp;': '&', '&AMP;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                           '&nbsp;': chr(160), '&laquo;': '«', '&raquo;': '»', '&eacute;': 'é',
                           '&mdash;': '—', '&hellip;': '…'}[piece], piece)
    END), '') AS plain_text
FROM vacancy_details
