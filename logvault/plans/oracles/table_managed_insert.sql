SELECT app_id, app_name, owner_team, criticality, business_domain FROM app_reference
