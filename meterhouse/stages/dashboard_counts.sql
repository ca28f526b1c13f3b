-- uses: stamped_resources
SELECT day, organization_id, count(*) AS dashboards FROM stamped_resources WHERE kind = 'dashboard' GROUP BY ALL
