-- uses: displayed_numbers
SELECT * EXCLUDE (id, loaded_at) FROM displayed_numbers WHERE id IS NULL
