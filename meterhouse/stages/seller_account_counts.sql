-- uses: stamped_resources
SELECT
    day, organization_id,
    count(*) FILTER (seller_account.integration_type = 'seller_central') AS seller_central_accounts,
    count(*) FILTER (seller_account.integration_type = 'vendor_central') AS vendor_central_accounts,
    count(DISTINCT coalesce(seller_account.country, seller_account.region)) AS spapi_marketplaces
FROM stamped_resources
WHERE kind = 'seller_account' AND seller_account IS NOT NULL
GROUP BY ALL
