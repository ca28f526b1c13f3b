"""Declared schemas of the twelve source tables.

Columns named ``id`` are unique, and ``id``, ``holder_type``, ``kind`` and ``loaded_at`` are never null. There are no
other constraints, so every job handles nulls, duplicate rows and orphaned foreign keys.
"""

SCHEMAS = {
    "organizations": """
        id BIGINT, name STRING, salesforce_id STRING, agency_id BIGINT, enabled BOOLEAN, locked INT,
        created_date TIMESTAMP_NTZ, asin_cap INT, sov_keyword_cap INT, ad_account_cap INT, dashboard_cap INT,
        user_cap INT
    """,
    "permission_grants": "holder_id BIGINT, holder_type STRING, permission_id BIGINT, codename STRING",
    "segments": "id BIGINT, organization_id BIGINT, enabled INT, is_demo INT, legacy_segment_id BIGINT",
    "segment_versions": """
        version_id BIGINT, segment_id BIGINT, product_id BIGINT, created_at TIMESTAMP_NTZ,
        inactive_at TIMESTAMP_NTZ, paused_at TIMESTAMP_NTZ
    """,
    "account_integrations": "id BIGINT, organization_id BIGINT, active_int INT, updated_at TIMESTAMP_NTZ",
    "integration_profiles": """
        account_integration_id BIGINT, profile_id BIGINT, status STRING, selected_status STRING,
        updated_at TIMESTAMP_NTZ
    """,
    "ad_profiles": "id BIGINT, country_code STRING, dsp_advertiser_ids ARRAY<BIGINT>",
    "campaigns": "id BIGINT, profile_id BIGINT",
    "campaign_facts": """
        campaign_id BIGINT, report_date DATE, ad_group_id BIGINT, currency_code_id STRING,
        combined_attributed_sales_14_day DECIMAL(18,2), cost DECIMAL(18,2), loaded_at TIMESTAMP_NTZ
    """,
    "currency_conversions": "rate_date DATE, from_currency_id STRING, to_currency_id STRING, rate DECIMAL(18,8)",
    "keyword_subscriptions": """
        organization_id BIGINT, keyword_id BIGINT, subscription_state STRING, updated_date TIMESTAMP_NTZ,
        platform_managed BOOLEAN
    """,
    "org_resources": """
        organization_id BIGINT, kind STRING, updated_at TIMESTAMP_NTZ, enabled_int INT, capability_id STRING,
        seller_account_id BIGINT, seller_account STRUCT<integration_type: STRING, country: STRING, region: STRING>
    """,
}

LOCAL_SALES = "combined_attributed_sales_14_day"
"""The sales column of ``campaign_facts``: sales within a 14-day attribution window, in the row's local currency."""
