-- uses: incremental_cutoff
SELECT * FROM incremental_cutoff
