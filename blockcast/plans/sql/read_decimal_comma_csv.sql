WITH lines AS (
  SELECT export_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines FROM meter_exports
),
cells AS (
  SELECT export_id, string_split(replace(lines[1], '"', ''), ';') AS names, string_split(replace(unnest(lines[2:]), '"', ''), ';') AS cells FROM lines
),
rows AS (SELECT export_id, try_strptime(cells[1], '%Y-%m-%d %H:%M:%S') AS stamp, cells, names, unnest(range(2, len(names) + 1)) AS i FROM cells)
SELECT export_id, names[i] AS meter, stamp, TRY_CAST(replace(nullif(cells[i], ''), ',', '.') AS DOUBLE) AS kw
FROM rows WHERE stamp IS NOT NULL
