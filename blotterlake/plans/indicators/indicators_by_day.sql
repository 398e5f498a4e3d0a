-- The seven indicators of every day that some lookup has.
-- uses: indicator_lookups_build
SELECT data, max(COLUMNS(* EXCLUDE (classe, data))) FROM indicator_lookups_build GROUP BY data
