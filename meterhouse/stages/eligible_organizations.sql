SELECT id, name, salesforce_id, agency_id, asin_cap FROM organizations WHERE enabled AND locked = 0
