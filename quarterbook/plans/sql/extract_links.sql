WITH elements AS (
    SELECT url, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (
        SELECT url, regexp_extract_all(html, '(?is)<a(\s("[^"]*"|''[^'']*''|[^>])*)?>.*?</a\s*>') AS found
        FROM listing_pages
        WHERE http_status = 200
    )
), parts AS (
    SELECT
        url, place,
        regexp_extract(
            element,
            '(?is)^<a(?:"[^"]*"|''[^'']*''|[^>"''])*?\s(href)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))',
            ['name', 'double_quoted', 'single_quoted', 'bare']
        ) AS attribute,
        regexp_replace(element, '</?[A-Za-z]("[^"]*"|''[^'']*''|[^>])*>', '', 'g') AS content
    FROM elements
), links AS (
    SELECT
        url, place,
        list_transform([attribute.double_quoted || attribute.single_quoted || attribute.bare, content], lambda text:
            text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
                .replace('&amp;', '&')
        ) AS decoded
    FROM parts
    WHERE attribute.name <> ''
)
SELECT
    url AS page_url,
    (row_number() OVER (PARTITION BY url ORDER BY place))::INTEGER AS pos,
    decoded[1] AS href,
    decoded[2] AS link_text
FROM links
WHERE NOT contains(link_text, 'Parent') AND NOT contains(href, '?C=')
