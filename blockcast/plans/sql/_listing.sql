-- shared: catalog rows of the first dataset01 table of every page (script bodies removed first)
clean AS (SELECT page_id, regexp_replace(html, '(?is)<script\b[^>]*>.*?</script>', '', 'g') AS h FROM listing_pages),
tabled AS (
  SELECT page_id,
         regexp_extract(h, '(?is)<table\b[^>]*\bclass\s*=\s*["'']?dataset01["'']?[^>]*>(.*?)</table>', 1) AS tbl,
         regexp_matches(h, '(?is)<table\b[^>]*\bclass\s*=\s*["'']?dataset01["'']?[^>]*>(.*?)</table>') AS has,
         nullif(regexp_extract(regexp_extract(h, '(?is)<input\b[^>]*\bid\s*=\s*["'']infSeq["''][^>]*>', 0),
                               '(?is)\bvalue\s*=\s*["'']([^"'']*)["'']', 1), '') AS inf_seq
  FROM clean
),
trs AS (
  SELECT page_id, inf_seq, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS l FROM tabled WHERE has
),
rowsx AS (SELECT page_id, inf_seq, unnest(range(1, len(l) + 1)) AS row_pos, unnest(l) AS r FROM trs),
cells AS (
  SELECT page_id, inf_seq, CAST(row_pos AS INTEGER) AS row_pos, regexp_extract_all(r, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS c
  FROM rowsx
),
linked AS (
  SELECT page_id, row_pos, inf_seq, regexp_replace(c[2], '(?s)<[^>]*>', '', 'g') AS name,
         regexp_extract(c[6], '(?is)<a\b[^>]*\bhref\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 1)
           || regexp_extract(c[6], '(?is)<a\b[^>]*\bhref\s*=\s*(?:"([^"]*)"|''([^'']*)'')', 2) AS href
  FROM cells WHERE len(c) >= 6
),
catalog AS (
  SELECT page_id, row_pos, nullif(regexp_extract(name, '(\d+)', 1), '') AS date,
         nullif(regexp_extract(href, '(\d+)', 1), '') AS seq_no, inf_seq
  FROM linked WHERE href <> ''
),
firsts AS (
  SELECT date AS month, arg_min(seq_no, (page_id, row_pos)) AS seq_no, arg_min(inf_seq, (page_id, row_pos)) AS inf_seq
  FROM catalog WHERE length(date) = 6 GROUP BY date
)
