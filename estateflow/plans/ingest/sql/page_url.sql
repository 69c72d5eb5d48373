SELECT DISTINCT feed, run_date, page_num,
       CASE page_num WHEN 0 THEN replace(url_template, '/p{}', '')
                     WHEN 1 THEN split_part(url_template, '/p{}', 1)
                     ELSE replace(url_template, '{}', page_num::VARCHAR) END AS url
FROM page_snapshots JOIN feeds USING (feed)
