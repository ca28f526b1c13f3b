-- Two names are within one edit if their common beginning and common end leave at most one character of the longer.
WITH cleaned AS (
    SELECT
        id, nullif(salesforce_id, '') AS crm,
        string_split(regexp_replace(lower(name), '[ \t\r\n]', '', 'g'), '') AS letters
    FROM organizations
),
pairs AS (
    SELECT
        a.id AS organization_id, b.id AS duplicate_of, coalesce(a.crm = b.crm, false) AS same_crm_id,
        CASE WHEN least(len(a.letters), len(b.letters)) >= 5 AND abs(len(a.letters) - len(b.letters)) <= 1 THEN
            a.letters = b.letters OR greatest(len(a.letters), len(b.letters)) <
                list_position([p[1] IS DISTINCT FROM p[2] FOR p IN list_zip(a.letters, b.letters)], true)
                + list_position([
                    p[1] IS DISTINCT FROM p[2] FOR p IN list_zip(list_reverse(a.letters), list_reverse(b.letters))
                ], true)
        ELSE false END AS similar_name
    FROM cleaned a
    JOIN cleaned b ON b.id < a.id
)
SELECT * FROM pairs
WHERE same_crm_id OR similar_name
QUALIFY duplicate_of = min(duplicate_of) OVER (PARTITION BY organization_id)
