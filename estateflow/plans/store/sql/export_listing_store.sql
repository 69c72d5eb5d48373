SELECT feed, coalesce(strftime(date, '%Y-%m'), 'undated') AS month, count(*) AS row_count,
       sum(length(coalesce(title, '')))::BIGINT AS title_chars, min(id) AS min_id, max(id) AS max_id,
       max(loaded_at) AS last_loaded_at
FROM listings GROUP BY ALL
