-- Per listing page, how much of the series list is stored and how many entries are poor.
SELECT coalesce(source_category, '') AS source_category,
       count(*) AS lines,
       count(*) FILTER (coalesce(series_id, '') = '') AS lines_without_id,
       count(DISTINCT nullif(series_id, '')) AS series,
       count(DISTINCT nullif(series_id, '')) FILTER (series_id IN (SELECT series_id FROM series_metadata)) AS stored,
       count(DISTINCT nullif(series_id, '')) FILTER (series_id IN (SELECT series_id FROM series_values)) AS with_values,
       count(*) FILTER (
           lower(trim(coalesce(name, ''), ' ')) IN ('', 'seasonally adjusted', 'not seasonally adjusted')
       ) AS weak_names
FROM series_catalogue
GROUP BY 1
