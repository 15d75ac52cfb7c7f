-- include: _star
SELECT company_key, company_name, company_tier, is_focal, is_competitor FROM dim_company
