-- uses: stamped_resources
SELECT day, organization_id, count(*) AS rulebooks FROM stamped_resources WHERE kind = 'rulebook' GROUP BY ALL
