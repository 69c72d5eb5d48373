-- uses: sink_jdbc_append
SELECT * EXCLUDE (id, loaded_at) FROM listings UNION ALL FROM sink_jdbc_append
