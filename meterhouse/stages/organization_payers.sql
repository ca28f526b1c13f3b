-- Every organization that has a billing entity.
SELECT o.id AS organization_id, payer.id AS billing_entity_id, payer.name AS billing_entity_name
FROM organizations o
JOIN organizations payer ON payer.id = coalesce(o.agency_id, o.id)
