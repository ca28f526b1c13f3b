-- uses: grant_holders
SELECT DISTINCT holder_id AS organization_id FROM grant_holders
